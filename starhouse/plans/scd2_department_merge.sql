SELECT row_number() OVER (ORDER BY valid_from > TIMESTAMP '2024-01-01', department_id, valid_from) AS department_sk,
       department_id, department, security_level, valid_from,
       lead(valid_from) OVER (PARTITION BY department_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, created_by, change_reason
FROM department_versions
