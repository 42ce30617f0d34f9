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
)
SELECT artist_name, count(*) AS play_count, count(DISTINCT track_name) AS titles,
       count(DISTINCT user_id) AS listeners
FROM parsed GROUP BY ALL
