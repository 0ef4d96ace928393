-- Each member's followed and interest vectors, pooled position by position.
WITH by_followed AS (
    SELECT uid, list(mean ORDER BY place) AS followed_mean
    FROM (
        SELECT uid, place, avg(x) AS mean
        FROM followed_topics JOIN topic_coordinates USING (topic)
        GROUP BY uid, place
    )
    GROUP BY uid
), by_interests AS (
    SELECT uid, list(mean ORDER BY place) AS interest_mean,
        list(weighted ORDER BY place) FILTER (weighted IS NOT NULL) AS interest_weighted
    FROM (
        SELECT uid, place, avg(x) AS mean, sum(weight * x) / nullif(sum(weight), 0) AS weighted
        FROM member_interests JOIN topic_coordinates USING (topic)
        GROUP BY uid, place
    )
    GROUP BY uid
)
SELECT uid, followed_mean, interest_mean, interest_weighted
FROM members LEFT JOIN by_followed USING (uid) LEFT JOIN by_interests USING (uid)
