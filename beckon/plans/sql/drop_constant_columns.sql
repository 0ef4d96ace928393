-- Which member columns hold exactly one value.
SELECT column_name, distinct_values = 1 AS dropped
FROM column_cardinality
WHERE table_name = 'members' AND column_name NOT IN ('uid', 'followed', 'interests')
