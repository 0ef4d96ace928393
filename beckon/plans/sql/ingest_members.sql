-- Members with followed topics and interests. A repeated interest has its first place and its last weight.
WITH entries AS (
    SELECT uid, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place
    FROM (SELECT uid, string_split(interests, ',') AS parts FROM members)
), once_each AS (
    SELECT uid, split_part(entry, ':', 1)[2:]::INT AS topic, min(place) AS place,
        arg_max(split_part(entry, ':', 2)::DOUBLE, place) AS weight
    FROM entries
    WHERE regexp_full_match(entry, 'T[1-9][0-9]{0,8}:-?[0-9]{1,9}(\.[0-9]+)?([eE]-[0-9]+)?')
    GROUP BY ALL
), lists AS (
    SELECT uid, list(topic ORDER BY place) AS topics, list(weight ORDER BY place) AS weights
    FROM once_each
    GROUP BY uid
)
SELECT m.* EXCLUDE (followed, interests),
    [e[2:]::INT FOR e IN string_split(coalesce(followed, ''), ',')
        IF regexp_full_match(e, 'T[1-9][0-9]{0,8}')] AS followed,
    coalesce(topics, []) AS interest_topics,
    coalesce(weights, []) AS interest_weights
FROM members AS m LEFT JOIN lists USING (uid)
