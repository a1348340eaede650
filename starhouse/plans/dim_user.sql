SELECT row_number() OVER (ORDER BY user_id) AS user_sk, user_id, first_name, last_name, email, security_level,
       TIMESTAMP '2024-01-01' AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current,
       'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
FROM cleared_staff
UNION ALL
-- The unknown member.
SELECT -1, -1, 'Anonymous', 'Viewer', 'N/A', 0::SMALLINT, TIMESTAMP '2000-01-01', NULL, true,
       'ETL_Initial_Load', 'Unknown member sentinel'
