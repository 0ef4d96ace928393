-- The range of every integer column, and the narrowest type whose limits strictly contain it.
WITH invite_ranges AS (
    SELECT [min(COLUMNS(*)), max(COLUMNS(*))]::BIGINT[]
    FROM (SELECT line_no, label, day, hour FROM labelled_invites)
), member_ranges AS (
    SELECT [min(COLUMNS(*)), max(COLUMNS(*))]::BIGINT[]
    FROM (SELECT flag_a, flag_b, flag_c, flag_d, flag_e FROM members)
), answer_ranges AS (
    SELECT [min(COLUMNS(*)), max(COLUMNS(*))]::BIGINT[]
    FROM (SELECT * EXCLUDE (aid, qid, uid, body_chars, body_words) FROM ingest_answers)
), ranges AS (
    SELECT 'invites' AS table_name, * FROM (UNPIVOT invite_ranges ON COLUMNS(*))
    UNION ALL SELECT 'members', * FROM (UNPIVOT member_ranges ON COLUMNS(*))
    UNION ALL SELECT 'answers', * FROM (UNPIVOT answer_ranges ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS min_value, value[2] AS max_value,
    CASE
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        WHEN name = 'line_no' THEN 'bigint'
        ELSE 'int'
    END AS stored_type
FROM ranges
