WITH versions AS (
    SELECT *, (lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), lower(rtrim(email, ' ')), security_level)
              AS tracked
    FROM user_history
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT row_number() OVER (ORDER BY valid_from > TIMESTAMP '2024-01-01', user_id, valid_from) AS user_sk,
       user_id, first_name, last_name, email, security_level, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, created_by, change_reason
FROM versions
