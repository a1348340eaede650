SELECT lower(rtrim(department_name, ' ')) AS department_key, action_key,
       max(department_name) AS department, max(action) AS action, count(*) AS event_count,
       (sum(process_time) // count(*))::BIGINT AS avg_process_time_sec,
       count(*) FILTER (is_escalated) AS escalated_events
FROM workflow_events JOIN logged_actions USING (action_key)
GROUP BY department_key, action_key
ORDER BY strip_accents(department_key), department_key, strip_accents(action_key), action_key
