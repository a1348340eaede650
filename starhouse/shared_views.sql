WITH RECURSIVE
-- Every workflow event once, whatever its date, user or article.
logged AS (
    SELECT DISTINCT *, lower(rtrim(action_name, ' ')) AS action_key FROM audit_log
),
-- The exported users whose role exists.
cleared_staff AS (
    SELECT u.*, r.security_level FROM staff_users u JOIN security_roles r USING (role_id)
),
-- The workflow fact.
workflow_events AS (
    SELECT l.*, u.department_id, d.department_name,
           u.security_level AS actor_level, a.security_level AS article_level,
           u.security_level < a.security_level AS is_escalated,
           strftime(l.acted_at, '%Y%m%d')::INT AS date_id,
           strftime(l.acted_at, '%Y%m')::INT AS month_id,
           date_diff('second', date_trunc('second', a.created_at), date_trunc('second', l.acted_at)) AS process_time
    FROM logged l
    JOIN articles a ON a.article_id = l.article_id
    JOIN cleared_staff u ON u.user_id = l.user_id
    JOIN departments d ON d.department_id = u.department_id
    WHERE year(l.acted_at) BETWEEN 2020 AND 2030
),
-- The reads that reach the read fact, with the reader as logged.
reads AS (
    SELECT v.*, a.category_id,
           strftime(v.viewed_at, '%Y%m%d')::INT AS date_id,
           strftime(v.viewed_at, '%Y%m')::INT AS month_id
    FROM (SELECT DISTINCT * FROM view_log) v
    JOIN articles a ON a.article_id = v.article_id
    WHERE year(v.viewed_at) BETWEEN 2020 AND 2030
),
-- The read fact by natural keys.
read_fact AS (
    SELECT v.view_id, coalesce(c.user_id, -1) AS user_id, v.article_id,
           coalesce(d.department_id, -1) AS department_id, v.date_id, v.duration_sec AS view_duration,
           v.user_id IS NULL AS is_anonymous, coalesce(c.security_level, 0)::SMALLINT AS security_level
    FROM reads v
    LEFT JOIN staff_users u ON u.user_id = v.user_id
    LEFT JOIN cleared_staff c ON c.user_id = v.user_id
    LEFT JOIN departments d ON d.department_id = u.department_id
),
-- Each user's exported record and later usable changes, one per point in time.
user_history AS (
    SELECT user_id, first_name, last_name, email, security_level, department_id,
           TIMESTAMP '2024-01-01' AS valid_from, 'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
    FROM cleared_staff
    UNION ALL
    SELECT user_id, first_name, last_name, email, security_level, department_id,
           changed_at, changed_by, change_reason
    FROM user_changes JOIN security_roles USING (role_id)
    WHERE changed_at > TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
),
-- The same entries as periods that together cover all of time.
user_periods AS (
    SELECT user_id, security_level, department_id,
           if(row_number() OVER by_time = 1, TIMESTAMP '-infinity', valid_from) AS holds_from,
           lead(valid_from, 1, TIMESTAMP 'infinity') OVER by_time AS holds_until
    FROM user_history
    WINDOW by_time AS (PARTITION BY user_id ORDER BY valid_from)
),
-- Each department's exported row, and the usable changes that alter its name or level.
department_versions AS (
    SELECT *, lower(rtrim(department, ' ')) AS department_key
    FROM (
        SELECT department_id, department_name AS department, 1::SMALLINT AS security_level,
               TIMESTAMP '2024-01-01' AS valid_from, 'ETL_Initial_Load' AS created_by, 'Initial load' AS change_reason
        FROM departments
        UNION ALL
        SELECT department_id, new_name, security_level, changed_at, changed_by, change_reason
        FROM catalog_changes
        WHERE changed_at > TIMESTAMP '2024-01-01'
          AND department_id IS NOT NULL AND new_name IS NOT NULL AND security_level IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY department_id, changed_at ORDER BY change_id DESC) = 1
    )
    QUALIFY (department_key, security_level)
        IS DISTINCT FROM lag((department_key, security_level)) OVER (PARTITION BY department_id ORDER BY valid_from)
),
department_periods AS (
    SELECT department_id, department, department_key,
           if(row_number() OVER by_time = 1, TIMESTAMP '-infinity', valid_from) AS holds_from,
           lead(valid_from, 1, TIMESTAMP 'infinity') OVER by_time AS holds_until
    FROM department_versions
    WINDOW by_time AS (PARTITION BY department_id ORDER BY valid_from)
),
calendar AS (
    SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date_id
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
),
-- The standard actions, with the clearance they call for and the status they set.
standard_actions(action_sk, action_key, action, required_level, status) AS (
    VALUES (1, 'draft', 'Draft', 1, 0), (2, 'submit', 'Submit', 1, 1), (3, 'review', 'Review', 3, NULL),
           (4, 'approve', 'Approve', 3, 2), (5, 'reject', 'Reject', 3, 3),
           (6, 'requestchange', 'RequestChange', 3, 4), (7, 'publish', 'Publish', 8, 2)
),
-- The logged actions, each in its commonest spelling.
logged_actions AS (
    SELECT action_key, arg_max(action_name, (uses, action_name)) AS action,
           coalesce(min(required_level), 1)::SMALLINT AS security_level
    FROM (SELECT lower(rtrim(action_name, ' ')) AS action_key, action_name, count(*) AS uses FROM audit_log GROUP BY ALL)
    LEFT JOIN standard_actions USING (action_key)
    GROUP BY action_key
)
