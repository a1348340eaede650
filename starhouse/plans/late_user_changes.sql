WITH changes AS (
    SELECT c.*,
           greatest(TIMESTAMP '2024-01-01', (
               SELECT max(o.changed_at) FROM user_changes o WHERE o.user_id = c.user_id AND o.export_date < c.export_date
           )) AS known_until,
           (SELECT min(o.changed_at) FROM user_changes o WHERE o.user_id = c.user_id AND o.changed_at > c.changed_at)
               AS holds_until
    FROM (SELECT DISTINCT change_id, user_id, changed_at, export_date FROM user_changes) c
)
SELECT c.change_id, c.user_id, c.changed_at, c.known_until, c.holds_until, count(l.log_id) AS affected_events
FROM changes c
LEFT JOIN logged l ON l.user_id = c.user_id AND l.export_date < c.export_date
    AND l.acted_at >= c.changed_at AND l.acted_at < coalesce(c.holds_until, TIMESTAMP 'infinity')
WHERE c.changed_at <= c.known_until
GROUP BY ALL
