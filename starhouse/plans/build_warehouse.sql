SELECT 'DimDate' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'DimAction', count(*) FROM logged_actions
UNION ALL SELECT 'DimCategory', count(*) FROM categories
UNION ALL SELECT 'DimTag', count(*) FROM topic_tags
UNION ALL SELECT 'DimArticle', count(*) FROM articles
UNION ALL SELECT 'DimUser', count(*) + 1 FROM cleared_staff
UNION ALL SELECT 'DimDepartment', count(*) + 1 FROM departments
UNION ALL SELECT 'FactAuditLog', count(*) FROM workflow_events
UNION ALL SELECT 'FactArticleView', count(*) FROM reads
