-- Questions with day, hour and five lists of ids.
SELECT qid,
    CASE WHEN readable THEN split_part(question_time, '-H', 1)[2:]::INT END AS q_day,
    CASE WHEN readable THEN split_part(question_time, '-H', 2)::INT END AS q_hour,
    [e[3:]::INT FOR e IN string_split(coalesce(title_chars, ''), ',')
        IF regexp_full_match(e, 'SW[1-9][0-9]{0,8}')] AS title_chars,
    [e[2:]::INT FOR e IN string_split(coalesce(title_words, ''), ',')
        IF regexp_full_match(e, 'W[1-9][0-9]{0,8}')] AS title_words,
    [e[3:]::INT FOR e IN string_split(coalesce(desc_chars, ''), ',')
        IF regexp_full_match(e, 'SW[1-9][0-9]{0,8}')] AS desc_chars,
    [e[2:]::INT FOR e IN string_split(coalesce(desc_words, ''), ',')
        IF regexp_full_match(e, 'W[1-9][0-9]{0,8}')] AS desc_words,
    [e[2:]::INT FOR e IN string_split(coalesce(topics, ''), ',')
        IF regexp_full_match(e, 'T[1-9][0-9]{0,8}')] AS topics
FROM (SELECT *, regexp_full_match(question_time, 'D[0-9]{1,5}-H([01]?[0-9]|2[0-3])') AS readable FROM questions)
