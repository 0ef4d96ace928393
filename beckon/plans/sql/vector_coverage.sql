-- The items of each list column, and those among them that have no usable vector.
WITH lists (table_name, column_name, kind, items) AS (
    SELECT 'members', 'followed', 'topic', flatten(list(followed)) FROM ingest_members
    UNION ALL SELECT 'members', 'interests', 'topic', flatten(list(interest_topics)) FROM ingest_members
    UNION ALL SELECT 'questions', 'title_chars', 'char', flatten(list(title_chars)) FROM ingest_questions
    UNION ALL SELECT 'questions', 'title_words', 'word', flatten(list(title_words)) FROM ingest_questions
    UNION ALL SELECT 'questions', 'desc_chars', 'char', flatten(list(desc_chars)) FROM ingest_questions
    UNION ALL SELECT 'questions', 'desc_words', 'word', flatten(list(desc_words)) FROM ingest_questions
    UNION ALL SELECT 'questions', 'topics', 'topic', flatten(list(topics)) FROM ingest_questions
    UNION ALL SELECT 'answers', 'body_chars', 'char', flatten(list(body_chars)) FROM ingest_answers
    UNION ALL SELECT 'answers', 'body_words', 'word', flatten(list(body_words)) FROM ingest_answers
)
SELECT table_name, column_name, count(id) AS item_count, count(DISTINCT id) AS distinct_items,
    count(id) FILTER (usable IS NULL) AS missing_count,
    count(DISTINCT id) FILTER (usable IS NULL) AS distinct_missing
FROM (SELECT table_name, column_name, kind, unnest(list_append(items, NULL)) AS id FROM lists)
LEFT JOIN (SELECT kind, id, true AS usable FROM ingest_embeddings) USING (kind, id)
GROUP BY table_name, column_name
