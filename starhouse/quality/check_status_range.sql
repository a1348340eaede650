SELECT 'articles' AS table_name, article_id AS row_id, status_code FROM articles WHERE status_code NOT BETWEEN 0 AND 4
UNION
SELECT 'catalog_changes', change_id, status_code FROM catalog_changes WHERE status_code NOT BETWEEN 0 AND 4
