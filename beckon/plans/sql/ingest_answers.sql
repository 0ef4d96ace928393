-- Answers with day, hour, two lists of ids and the metrics.
SELECT aid, qid, uid,
    CASE WHEN readable THEN split_part(answer_time, '-H', 1)[2:]::INT END AS a_day,
    CASE WHEN readable THEN split_part(answer_time, '-H', 2)::INT END AS a_hour,
    [e[3:]::INT FOR e IN string_split(coalesce(body_chars, ''), ',')
        IF regexp_full_match(e, 'SW[1-9][0-9]{0,8}')] AS body_chars,
    [e[2:]::INT FOR e IN string_split(coalesce(body_words, ''), ',')
        IF regexp_full_match(e, 'W[1-9][0-9]{0,8}')] AS body_words,
    is_excellent, is_recommended, is_roundtable, has_image, has_video, word_count, likes, unlikes,
    comments, bookmarks, thanks, reports, unhelpful, downvotes
FROM (SELECT *, regexp_full_match(answer_time, 'D[0-9]{1,5}-H([01]?[0-9]|2[0-3])') AS readable FROM answers)
