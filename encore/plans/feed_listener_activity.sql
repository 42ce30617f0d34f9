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
), ontime AS (SELECT user_id, played_at, track_name FROM parsed WHERE played_at IS NOT NULL AND epoch_us(received_at) - epoch_us(played_at) <= 21600000000), gaps AS (
  SELECT *,
         row_number() OVER w AS play_no,
         coalesce(epoch_ms(played_at) - epoch_ms(lag(played_at) OVER w), 0) AS gap_ms
  FROM ontime
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at, track_name)
), tagged AS (
  SELECT *,
         CAST(sum(CASE WHEN play_no = 1 OR gap_ms > 1200000 THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id ORDER BY play_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS session_no
  FROM gaps
), sessions AS (
  SELECT user_id, count(DISTINCT session_no) AS sessions FROM tagged GROUP BY user_id
)
SELECT user_id,
       count(*) AS messages,
       count(*) FILTER (epoch_us(received_at) - epoch_us(played_at) <= 21600000000) AS on_time_plays,
       count(*) FILTER (epoch_us(received_at) - epoch_us(played_at) > 21600000000) AS late_plays,
       coalesce(any_value(sessions), 0) AS sessions
FROM parsed LEFT JOIN sessions USING (user_id)
GROUP BY user_id
