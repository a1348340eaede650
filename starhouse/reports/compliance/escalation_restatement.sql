SELECT month_id, count(*) AS event_count, count(*) FILTER (is_escalated) AS escalated_at_load,
       count(*) FILTER (p.security_level < article_level) AS escalated_at_event,
       count(*) FILTER (p.security_level < article_level AND NOT is_escalated) AS newly_flagged,
       count(*) FILTER (p.security_level >= article_level AND is_escalated) AS cleared
FROM workflow_events e
JOIN user_periods p ON p.user_id = e.user_id AND e.acted_at >= p.holds_from AND e.acted_at < p.holds_until
GROUP BY month_id
