WITH RECURSIVE
links AS (
    SELECT DISTINCT l.user_id AS src, a.user_id AS dst
    FROM logged l JOIN articles a ON a.article_id = l.article_id
    WHERE l.action_key = 'approve' AND l.user_id <> a.user_id
),
paths(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT paths.src, links.dst FROM paths JOIN links ON links.src = paths.dst
)
SELECT there.src AS user_id, min(there.dst) AS circle_id, count(*) AS circle_size
FROM paths there JOIN paths back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
