-- Reference result over the raw log, the feed and the typed plays together, in DuckDB SQL.
WITH log_lines AS (
  SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM play_log
), feed_firsts AS (
  SELECT arg_min(value, feed_offset) AS value FROM play_feed GROUP BY message_id
), feed_lines AS (
  SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM feed_firsts
), all_plays AS (
  SELECT f[1] AS user_id,
         CASE WHEN len(f) = 6 THEN f[4] ELSE 'Unknown' END AS artist_name,
         CASE WHEN len(f) = 6 THEN f[6] ELSE 'Unknown' END AS track_name
  FROM (SELECT f FROM log_lines UNION ALL SELECT f FROM feed_lines)
  UNION ALL
  SELECT user_id,
         CASE WHEN track_name <> '' THEN artist_name ELSE 'Unknown' END,
         CASE WHEN track_name <> '' THEN track_name ELSE 'Unknown' END
  FROM listens
)
SELECT user_id, count(DISTINCT track_name) AS distinct_songs FROM all_plays GROUP BY user_id
