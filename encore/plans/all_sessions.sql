-- Reference result over the typed plays, in DuckDB SQL.
WITH plays AS (
  SELECT user_id, played_at,
         CASE WHEN track_name <> '' THEN artist_name ELSE 'Unknown' END AS artist_name,
         CASE WHEN track_name <> '' THEN track_name ELSE 'Unknown' END AS track_name
  FROM listens
), timed AS (SELECT user_id, played_at, track_name FROM plays WHERE played_at IS NOT NULL), gaps AS (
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
SELECT user_id, session_no, session_start, session_end, duration_ms, n_plays, playlist, is_final FROM final_sessions
