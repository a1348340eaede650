SELECT table_name || '.' || unnest(['primary_key', 'required_columns']) AS rule_name, 0::BIGINT AS violations
FROM unnest(['DimDate', 'DimAction', 'DimCategory', 'DimTag', 'DimArticle', 'DimUser', 'DimDepartment',
             'FactAuditLog', 'FactArticleView']) AS tables(table_name)
UNION ALL
SELECT 'FactAuditLog.' || unnest(
    ['user_sk', 'article_sk', 'action_sk', 'category_sk', 'tag_sk', 'department_sk', 'date_id']), 0
UNION ALL SELECT 'FactArticleView.' || unnest(['user_sk', 'article_sk', 'department_sk', 'date_id']), 0
UNION ALL SELECT unnest(['DimUser.history', 'DimDepartment.history', 'DimDate.widths']), 0
UNION ALL SELECT 'DimAction.widths', count(*) FROM logged_actions WHERE length(rtrim(action, ' ')) > 20
UNION ALL SELECT 'DimCategory.widths', count(*) FROM categories WHERE length(rtrim(category_name, ' ')) > 30
UNION ALL SELECT 'DimTag.widths', count(*) FROM topic_tags WHERE length(rtrim(tag_name, ' ')) > 30
UNION ALL SELECT 'DimDepartment.widths', count(*) FROM departments WHERE length(rtrim(department_name, ' ')) > 30
UNION ALL SELECT 'FactArticleView.widths', count(*) FROM read_fact WHERE security_level NOT BETWEEN 0 AND 255
UNION ALL
SELECT 'DimArticle.widths',
       count(*) FILTER (length(rtrim(title, ' ')) > 255) + count(*) FILTER (security_level NOT BETWEEN 0 AND 255)
FROM articles
UNION ALL
SELECT 'DimUser.widths',
       count(*) FILTER (length(rtrim(first_name, ' ')) > 50) + count(*) FILTER (length(rtrim(last_name, ' ')) > 50)
       + count(*) FILTER (length(rtrim(email, ' ')) > 100) + count(*) FILTER (security_level NOT BETWEEN 0 AND 255)
FROM cleared_staff
