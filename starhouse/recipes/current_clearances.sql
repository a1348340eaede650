SELECT user_id, arg_max(security_level, valid_from) AS security_level, max(valid_from) AS valid_from
FROM (
    SELECT * FROM user_history
    QUALIFY security_level IS DISTINCT FROM lag(security_level) OVER (PARTITION BY user_id ORDER BY valid_from)
)
GROUP BY user_id
