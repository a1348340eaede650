WITH delivered AS (
    SELECT 'audit_log' AS source_table, export_date, log_id AS event_id, export_date - acted_at::DATE AS delay,
           log_id IN (SELECT log_id FROM workflow_events) AS loaded
    FROM audit_log
    UNION ALL
    SELECT 'view_log', export_date, view_id, export_date - viewed_at::DATE, view_id IN (SELECT view_id FROM reads)
    FROM view_log
)
SELECT source_table, export_date, count(*) AS received_rows, count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(DISTINCT event_id) FILTER (NOT loaded) AS rejected_rows,
       count(DISTINCT event_id) FILTER (loaded) AS loaded_rows,
       count(DISTINCT event_id) FILTER (loaded AND delay > 0) AS late_rows,
       coalesce(max(delay) FILTER (loaded AND delay > 0), 0)::INT AS max_delay_days
FROM delivered
GROUP BY ALL
