WITH RECURSIVE
worked AS (SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY article_id) AS colleague FROM audit_log),
links(src, dst) AS (SELECT user_id, colleague FROM worked UNION SELECT colleague, user_id FROM worked),
-- Only a user without a lower neighbour can be the lowest of a group.
reached(origin, user_id) AS (
    SELECT src, src FROM links GROUP BY src HAVING min(dst) >= src
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = user_id WHERE dst > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
