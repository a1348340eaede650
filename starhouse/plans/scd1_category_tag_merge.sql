WITH
edits AS (SELECT * FROM catalog_changes WHERE new_name IS NOT NULL AND security_level IS NOT NULL),
states(dimension_name, member_id, member_name, security_level, changed_at, change_id) AS (
    SELECT 'category', category_id, new_name, security_level, changed_at, change_id FROM edits
    UNION ALL SELECT 'tag', tag_id, new_name, security_level, changed_at, change_id FROM edits
    UNION ALL SELECT 'category', category_id, category_name, 1::SMALLINT, NULL, NULL FROM categories
    UNION ALL SELECT 'tag', tag_id, tag_name, 1::SMALLINT, NULL, NULL FROM topic_tags
),
members AS (
    SELECT *, bool_and(change_id IS NOT NULL) OVER (PARTITION BY dimension_name, member_id) AS is_new
    FROM states
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dimension_name, member_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT dimension_name, member_id,
       row_number() OVER (PARTITION BY dimension_name ORDER BY is_new, member_id) AS member_sk,
       member_name, security_level, is_new
FROM members
