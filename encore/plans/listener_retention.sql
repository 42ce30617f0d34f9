-- Reference result over the raw play log, in DuckDB SQL.
WITH lines AS (
  SELECT log_file, line_no, value, string_split(rtrim(value, chr(9)), chr(9)) AS f
  FROM play_log
), parsed AS (
  SELECT log_file, line_no, value, f,
         f[1] AS user_id,
         f[2] AS time_text,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS played_at,
         CASE WHEN len(f) = 6 THEN f[3] END AS artist_id,
         CASE WHEN len(f) = 6 THEN f[4] ELSE 'Unknown' END AS artist_name,
         CASE WHEN len(f) = 6 THEN f[5] END AS track_id,
         CASE WHEN len(f) = 6 THEN f[6] ELSE 'Unknown' END AS track_name,
         CAST(len(f) AS INTEGER) AS n_fields,
         len(f) = 6 AS is_valid
  FROM lines
), weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM parsed WHERE played_at IS NOT NULL
), cohorts AS (
  SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
), later AS (
  SELECT cohort_week, cohort_size,
         unnest(range(0, CAST(((SELECT max(week) FROM weeks) - cohort_week) / 7 AS BIGINT) + 1)) AS weeks_later
  FROM sizes
)
SELECT l.cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size,
       (SELECT count(*) FROM cohorts c JOIN weeks w USING (user_id)
        WHERE c.cohort_week = l.cohort_week AND w.week = l.cohort_week + CAST(7 * weeks_later AS INTEGER)) AS listeners
FROM later l
