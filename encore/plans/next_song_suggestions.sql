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
), steps AS (
  SELECT lag(artist_name) OVER w AS artist_name, lag(track_name) OVER w AS track_name,
         artist_name AS next_artist_name, track_name AS next_track_name,
         epoch_ms(played_at) - epoch_ms(lag(played_at) OVER w) AS gap_ms
  FROM parsed WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at, track_name, artist_name)
), counts AS (
  SELECT artist_name, track_name, next_artist_name, next_track_name, count(*) AS times_next
  FROM steps
  WHERE gap_ms <= 1200000
    AND NOT (artist_name = next_artist_name AND track_name = next_track_name)
    AND NOT (artist_name = 'Unknown' AND track_name = 'Unknown')
    AND NOT (next_artist_name = 'Unknown' AND next_track_name = 'Unknown')
  GROUP BY ALL
)
SELECT artist_name, track_name,
       CAST(row_number() OVER (PARTITION BY artist_name, track_name
         ORDER BY times_next DESC, next_artist_name, next_track_name) AS INTEGER) AS position,
       next_artist_name, next_track_name, times_next
FROM counts
QUALIFY position <= 10
