-- The non-zero slots of each invitation's model vector.
WITH listed AS (
    SELECT split, line_no, label,
        list_value(*COLUMNS('_code$')) AS codes, list_value(*COLUMNS('_scaled$')) AS numbers
    FROM minmax_model_inputs
), blocks AS (
    SELECT list_value(*COLUMNS(*)) AS sizes FROM (SELECT max(COLUMNS('_code$')) + 1 FROM minmax_model_inputs)
), sized AS (
    SELECT *, (SELECT sizes FROM blocks) AS sizes FROM listed
)
SELECT split, line_no, label,
    (list_sum(sizes) + len(numbers))::INT AS slot_count,
    ([codes[i] + coalesce(list_sum(sizes[:i - 1]), 0) FOR i IN generate_series(1, 16)]
        || [list_sum(sizes) + i - 1 FOR i IN generate_series(1, 7) IF numbers[i] <> 0])::INT[] AS slot_indexes,
    [1::DOUBLE FOR code IN codes] || [number FOR number IN numbers IF number <> 0] AS slot_values
FROM sized
