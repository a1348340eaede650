SELECT article_id, tag_id, tag_name FROM articles LEFT JOIN topic_tags USING (tag_id)
