-- The lengths and creation time of each question.
SELECT qid,
    len(title_chars)::INT AS title_char_count,
    len(title_words)::INT AS title_word_count,
    len(desc_chars)::INT AS desc_char_count,
    len(desc_words)::INT AS desc_word_count,
    len(topics)::INT AS topic_count,
    q_day, q_hour
FROM ingest_questions
