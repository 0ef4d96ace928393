-- The invited answers of each question, and how recent their invitations are.
SELECT snapshot, qid,
    count(DISTINCT aid) AS q_replies,
    count(DISTINCT aid) FILTER (age < 3) AS q_replies_last3,
    count(DISTINCT aid) FILTER (age < 7) AS q_replies_last7,
    count(DISTINCT aid) FILTER (age < 14) AS q_replies_last14,
    q_replies_last3 / q_replies AS q_reply_share_last3,
    q_replies_last7 / q_replies AS q_reply_share_last7,
    q_replies_last14 / q_replies AS q_reply_share_last14,
    max(a_day) AS q_last_answer_day
FROM answer_matches
GROUP BY snapshot, qid
