-- Reference result over the raw play log, in DuckDB SQL.
SELECT log_file, line_no, value FROM play_log
