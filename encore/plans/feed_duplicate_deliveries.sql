-- Reference result over the play message feed (each message once, first copy), in DuckDB SQL.
SELECT message_id, count(*) AS copies, count(DISTINCT (feed_partition, feed_offset)) AS positions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM play_feed GROUP BY message_id HAVING count(*) > 1
