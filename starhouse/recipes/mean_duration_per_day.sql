SELECT date_id, (sum(duration_sec) // nullif(count(duration_sec), 0))::BIGINT AS avg_duration_sec
FROM reads
GROUP BY date_id
