-- Reference result over the typed plays, in DuckDB SQL.
WITH plays AS (
  SELECT user_id, played_at,
         CASE WHEN track_name <> '' THEN artist_name ELSE 'Unknown' END AS artist_name,
         CASE WHEN track_name <> '' THEN track_name ELSE 'Unknown' END AS track_name
  FROM listens
)
, per_title AS (SELECT user_id, track_name, count(*) AS play_count FROM plays GROUP BY ALL)
SELECT user_id,
       arg_min(track_name, (-play_count, track_name)) AS track_name,
       max(play_count) AS play_count,
       CAST(sum(play_count) AS BIGINT) AS plays
FROM per_title GROUP BY user_id
