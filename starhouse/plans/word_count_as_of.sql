WITH
exported AS (SELECT article_id, len(string_split(rtrim(content_text, ' '), ' '))::INT AS words FROM articles),
edits AS (
    SELECT article_id, changed_at, change_id, len(string_split(rtrim(content_text, ' '), ' '))::INT AS words
    FROM catalog_changes
    WHERE content_text IS NOT NULL
)
SELECT l.log_id, l.article_id, e.change_id, coalesce(e.words, a.words) AS article_word_count,
       article_word_count - a.words AS word_count_change
FROM logged l
JOIN exported a ON a.article_id = l.article_id
LEFT JOIN edits e ON e.article_id = l.article_id AND e.changed_at <= l.acted_at
QUALIFY row_number() OVER (PARTITION BY l.log_id ORDER BY e.changed_at DESC, e.change_id DESC) = 1
