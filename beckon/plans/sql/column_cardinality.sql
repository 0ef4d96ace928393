-- The distinct values and the nulls in every raw column of members and questions.
WITH member_counts AS (
    SELECT [count(DISTINCT COLUMNS(*)), count(*) - count(COLUMNS(*))] FROM members
), question_counts AS (
    SELECT [count(DISTINCT COLUMNS(*)), count(*) - count(COLUMNS(*))] FROM questions
)
SELECT 'members' AS table_name, column_name, counts[1] AS distinct_values, counts[2] AS null_rows
FROM (UNPIVOT member_counts ON COLUMNS(*) INTO NAME column_name VALUE counts)
UNION ALL
SELECT 'questions', column_name, counts[1], counts[2]
FROM (UNPIVOT question_counts ON COLUMNS(*) INTO NAME column_name VALUE counts)
