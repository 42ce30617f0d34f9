-- Reference result over the typed plays, in DuckDB SQL.
WITH plays AS (
  SELECT user_id, played_at,
         CASE WHEN track_name <> '' THEN artist_name ELSE 'Unknown' END AS artist_name,
         CASE WHEN track_name <> '' THEN track_name ELSE 'Unknown' END AS track_name
  FROM listens
), timed AS (SELECT user_id, played_at, track_name FROM plays WHERE played_at IS NOT NULL)
SELECT user_id, played_at, count(*) AS n_plays, list_sort(list(track_name)) AS titles
FROM timed GROUP BY user_id, played_at HAVING count(*) >= 2
