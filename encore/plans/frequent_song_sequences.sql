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
  SELECT user_id, played_at, artist_name, track_name,
         coalesce(epoch_ms(played_at) - epoch_ms(lag(played_at) OVER w) > 1200000, true) AS opens
  FROM parsed WHERE played_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at, track_name, artist_name)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY played_at) AS session_no FROM marked
), sessions AS (
  SELECT user_id, session_no,
         list({'artist_name': artist_name, 'track_name': track_name} ORDER BY played_at, track_name, artist_name) AS played
  FROM numbered GROUP BY user_id, session_no
), starts AS (
  SELECT *, unnest(range(1, len(played) - 1)) AS first FROM sessions
), stretches AS (
  SELECT *, unnest(range(first + 2, len(played) + 1)) AS last FROM starts
), runs AS (
  SELECT played[first:last] AS songs, count(DISTINCT (user_id, session_no)) AS sessions, count(DISTINCT user_id) AS listeners
  FROM stretches
  WHERE NOT list_contains(played[first:last], {'artist_name': 'Unknown', 'track_name': 'Unknown'})
  GROUP BY songs HAVING sessions >= 2
), parts AS (
  SELECT songs[1:len(songs) - 1] AS songs, sessions FROM runs
  UNION
  SELECT songs[2:len(songs)], sessions FROM runs
)
SELECT songs, CAST(len(songs) AS INTEGER) AS n_songs, sessions, listeners
FROM runs ANTI JOIN parts USING (songs, sessions)
