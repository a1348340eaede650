SELECT *, signed_in_readers / (
           SELECT nullif(count(*), 0) FROM staff_users WHERE department_id = nullif(reader_department_id, -1)
       ) AS staff_reach
FROM (
    SELECT coalesce(reader.department_id, -1) AS reader_department_id,
           coalesce(owner.department_id, -1) AS owner_department_id,
           count(*) AS total_views, count(DISTINCT v.user_id) AS signed_in_readers
    FROM reads v
    JOIN articles a ON a.article_id = v.article_id
    LEFT JOIN departments AS owner ON owner.department_id = a.department_id
    LEFT JOIN staff_users u ON u.user_id = v.user_id
    LEFT JOIN departments AS reader ON reader.department_id = u.department_id
    GROUP BY ALL
)
