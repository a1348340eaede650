SELECT change_id, 'new_name' AS column_name, changed_by FROM catalog_changes WHERE new_name IS NULL
UNION
SELECT change_id, 'security_level', changed_by FROM catalog_changes WHERE security_level IS NULL
UNION
SELECT change_id, 'content_text', changed_by FROM catalog_changes WHERE article_id IS NOT NULL AND content_text IS NULL
UNION
SELECT change_id, 'status_code', changed_by FROM catalog_changes WHERE article_id IS NOT NULL AND status_code IS NULL
UNION
SELECT change_id, 'record_id', changed_by FROM catalog_changes
WHERE article_id IS NULL AND category_id IS NULL AND tag_id IS NULL AND department_id IS NULL
