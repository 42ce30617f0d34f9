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
), marked AS (
  SELECT user_id, played_at,
         coalesce(epoch_ms(played_at) - epoch_ms(lag(played_at) OVER w) > 1200000, true) AS opens
  FROM parsed WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at)
), sessions AS (
  SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end
  FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no FROM marked)
  GROUP BY user_id, session_no
), moments AS (
  SELECT session_start AS moment FROM sessions
  UNION
  SELECT unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) FROM sessions
), counted AS (
  SELECT moment, count(*) AS listeners FROM moments JOIN sessions ON moment BETWEEN session_start AND session_end GROUP BY moment
)
SELECT CAST(moment AT TIME ZONE 'UTC' AS DATE) AS play_date, max(listeners) AS peak_listeners,
       arg_max(moment, (listeners, -epoch(moment))) AS peak_at
FROM counted GROUP BY play_date
