SELECT date_id, count(*) FILTER (is_escalated) AS escalated_events FROM workflow_events GROUP BY date_id
