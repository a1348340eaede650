SELECT user_id, security_level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * FROM user_history
    QUALIFY security_level IS DISTINCT FROM lag(security_level) OVER (PARTITION BY user_id ORDER BY valid_from)
)
