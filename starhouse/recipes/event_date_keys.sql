SELECT log_id, strftime(acted_at, '%Y%m%d')::INT AS date_id FROM logged
