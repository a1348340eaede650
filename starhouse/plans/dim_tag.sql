SELECT row_number() OVER (ORDER BY tag_id) AS tag_sk, tag_id, tag_name AS tag, 1::SMALLINT AS security_level
FROM topic_tags
