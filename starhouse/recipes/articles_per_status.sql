SELECT status_code, count(*) AS article_count,
       if(status_code >= 0, ['Draft', 'Submitted', 'Approved', 'Rejected', 'Changes requested'][status_code + 1], NULL)
           AS status
FROM articles
GROUP BY status_code
