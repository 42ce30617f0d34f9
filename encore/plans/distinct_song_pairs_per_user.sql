-- Reference result over the typed plays, in DuckDB SQL.
WITH plays AS (
  SELECT user_id, played_at,
         CASE WHEN track_name <> '' THEN artist_name ELSE 'Unknown' END AS artist_name,
         CASE WHEN track_name <> '' THEN track_name ELSE 'Unknown' END AS track_name
  FROM listens
)
SELECT user_id, count(DISTINCT (artist_name, track_name)) AS distinct_songs FROM plays GROUP BY user_id
