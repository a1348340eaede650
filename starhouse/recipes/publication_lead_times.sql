SELECT article_id,
       date_diff('second', date_trunc('second', created_at), date_trunc('second', published_at)) AS lead_time_sec
FROM articles
