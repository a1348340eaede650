SELECT coalesce(department_id, 0) AS department_id, coalesce(action_key, 'ALL') AS action_key,
       coalesce(event_year, 0)::INT AS year, count(*) AS event_count, count(DISTINCT article_id) AS article_count,
       count(*) FILTER (is_escalated) AS escalated_events,
       (sum(process_time) // count(*))::BIGINT AS avg_process_time_sec
FROM (SELECT *, year(acted_at) AS event_year FROM workflow_events) e
GROUP BY CUBE (e.department_id, e.action_key, e.event_year)
HAVING count(*) > 0
