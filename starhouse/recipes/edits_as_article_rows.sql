SELECT DISTINCT change_id, article_id, new_name AS title, status_code, security_level,
       TIMESTAMP '2024-01-01' AS created_at, NULL::TIMESTAMP AS published_at, NULL::BIGINT AS tag_id
FROM catalog_changes
WHERE article_id IS NOT NULL
