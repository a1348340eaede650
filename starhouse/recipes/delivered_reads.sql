SELECT count(*) AS row_count FROM view_log
