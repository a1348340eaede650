SELECT row_number() OVER (ORDER BY department_id) AS department_sk, department_id, department_name AS department,
       1::SMALLINT AS security_level, TIMESTAMP '2024-01-01' AS valid_from, NULL::TIMESTAMP AS valid_to,
       true AS is_current, 'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
FROM departments
UNION ALL
-- The unknown member.
SELECT -1, -1, 'Unknown', 0::SMALLINT, TIMESTAMP '2000-01-01', NULL, true, 'ETL_Initial_Load', 'Unknown member sentinel'
