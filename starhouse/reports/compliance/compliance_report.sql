SELECT department_id, department_name AS department, user_id, count(*) AS event_count,
       count(*) FILTER (is_escalated) AS escalated_events, escalated_events / event_count AS escalated_share
FROM workflow_events
GROUP BY department_id, department_name, user_id
