WITH
stored AS (SELECT *, row_number() OVER (ORDER BY article_id) AS previous_sk FROM articles),
edits AS (
    SELECT * FROM catalog_changes
    WHERE article_id IS NOT NULL AND new_name IS NOT NULL AND content_text IS NOT NULL
      AND status_code BETWEEN 0 AND 4 AND security_level BETWEEN 0 AND 255
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY previous_sk NULLS LAST, e.article_id) AS article_sk, previous_sk,
       coalesce(s.article_id, e.article_id) AS article_id,
       coalesce(e.new_name, s.title) AS title,
       coalesce(e.content_text, s.content_text) AS content_text,
       coalesce(e.status_code, s.status_code) AS status_code,
       coalesce(e.security_level, s.security_level) AS security_level,
       CASE
           WHEN previous_sk IS NULL THEN 'inserted'
           WHEN e.new_name <> s.title OR e.content_text <> s.content_text
             OR e.status_code <> s.status_code OR e.security_level <> s.security_level THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM stored s FULL JOIN edits e ON e.article_id = s.article_id
