SELECT d.department_key, l.action_key, max(d.department) AS department, max(s.action) AS action,
       count(*) AS event_count,
       (sum(date_diff('second', date_trunc('second', a.created_at), date_trunc('second', l.acted_at)))
           // count(*))::BIGINT AS avg_process_time_sec,
       count(*) FILTER (u.security_level < a.security_level) AS escalated_events
FROM logged l
JOIN logged_actions s ON s.action_key = l.action_key
JOIN articles a ON a.article_id = l.article_id
JOIN user_periods u ON u.user_id = l.user_id AND l.acted_at >= u.holds_from AND l.acted_at < u.holds_until
JOIN department_periods d
  ON d.department_id = u.department_id AND l.acted_at >= d.holds_from AND l.acted_at < d.holds_until
WHERE year(l.acted_at) BETWEEN 2020 AND 2030
GROUP BY d.department_key, l.action_key
ORDER BY strip_accents(d.department_key), d.department_key, strip_accents(l.action_key), l.action_key
