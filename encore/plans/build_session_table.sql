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
), timed AS (SELECT log_file, line_no, user_id, played_at, track_name FROM parsed WHERE played_at IS NOT NULL), gaps AS (
  SELECT *,
         row_number() OVER w AS play_no,
         coalesce(epoch_ms(played_at) - epoch_ms(lag(played_at) OVER w), 0) AS gap_ms
  FROM timed
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at, track_name)
), tagged AS (
  SELECT *,
         CAST(sum(CASE WHEN play_no = 1 OR gap_ms > 1200000 THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY play_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no
  FROM gaps
), sessions AS (
  SELECT user_id, session_no,
         min(played_at) AS session_start,
         max(played_at) AS session_end,
         epoch_ms(max(played_at)) - epoch_ms(min(played_at)) AS duration_ms,
         count(*) AS n_plays,
         list(track_name ORDER BY played_at, track_name) AS playlist
  FROM tagged
  GROUP BY user_id, session_no
), final_sessions AS (
  SELECT *, session_no = max(session_no) OVER (PARTITION BY user_id) AS is_final
  FROM sessions
)
SELECT user_id, session_no, session_start, session_end, duration_ms, n_plays, playlist, is_final
FROM final_sessions
