-- The vocabulary indexes of each invitation's first ten question topics and interests, padded with 0.
WITH vocabulary AS (
    SELECT list(topic ORDER BY topic) AS known
    FROM (SELECT topic FROM question_topics UNION SELECT topic FROM member_interests)
), asked AS (
    SELECT qid, [list_position(known, topic) FOR topic IN topics] AS indexes
    FROM (SELECT qid, topics, (SELECT known FROM vocabulary) AS known FROM ingest_questions)
), liked AS (
    SELECT uid, [list_position(known, topic) FOR topic IN interest_topics] AS indexes
    FROM (SELECT uid, interest_topics, (SELECT known FROM vocabulary) AS known FROM ingest_members)
)
SELECT split, line_no,
    list_resize(coalesce(asked.indexes, []), 10, 0) AS question_sequence,
    list_resize(coalesce(liked.indexes, []), 10, 0) AS interest_sequence
FROM ingest_invites LEFT JOIN asked USING (qid) LEFT JOIN liked USING (uid)
