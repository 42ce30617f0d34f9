-- Reference result over the raw play log, in DuckDB SQL.
SELECT value, count(*) AS copies, count(DISTINCT log_file) AS files
FROM play_log GROUP BY value HAVING count(*) >= 2
