-- Reference result over the play message feed (each message once, first copy), in DuckDB SQL.
WITH firsts AS (
  SELECT message_id,
         arg_min(feed_partition, feed_offset) AS feed_partition,
         min(feed_offset) AS feed_offset,
         arg_min(received_at, feed_offset) AS received_at,
         arg_min(value, feed_offset) AS value
  FROM play_feed
  GROUP BY message_id
), lines AS (
  SELECT *, string_split(rtrim(value, chr(9)), chr(9)) AS f FROM firsts
), parsed AS (
  SELECT message_id, feed_partition, feed_offset, received_at, value,
         f[1] AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS played_at,
         CASE WHEN len(f) = 6 THEN f[4] ELSE 'Unknown' END AS artist_name,
         CASE WHEN len(f) = 6 THEN f[6] ELSE 'Unknown' END AS track_name,
         CAST(len(f) AS INTEGER) AS n_fields,
         len(f) = 6 AS is_valid
  FROM lines
)
SELECT user_id, count(DISTINCT track_name) AS distinct_songs FROM parsed GROUP BY user_id
