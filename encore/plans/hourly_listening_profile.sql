-- Reference result over the typed plays, in DuckDB SQL.
SELECT CAST(CAST(floor(epoch(played_at) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour_of_day,
       count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM listens
WHERE played_at IS NOT NULL
GROUP BY ALL
