-- Each member's habits in answering invitations; -1 where there are no values.
WITH ballots AS (
    SELECT snapshot, uid, 'hour' AS poll, a_hour AS choice FROM answer_matches
    UNION ALL SELECT snapshot, uid, 'hour_last3', a_hour FROM answer_matches WHERE age < 3
    UNION ALL SELECT snapshot, uid, 'hour_last7', a_hour FROM answer_matches WHERE age < 7
    UNION ALL SELECT snapshot, uid, 'hour_last14', a_hour FROM answer_matches WHERE age < 14
    UNION ALL SELECT snapshot, uid, 'weekday', a_day % 7 FROM answer_matches
), winners AS (
    SELECT snapshot, uid, poll, choice
    FROM ballots
    GROUP BY snapshot, uid, poll, choice
    QUALIFY rank() OVER (PARTITION BY snapshot, uid, poll ORDER BY count(*) DESC) = 1
), modes AS (
    SELECT snapshot, uid,
        coalesce(floor(avg(choice) FILTER (poll = 'hour')), -1)::INT AS u_modal_hour,
        coalesce(floor(avg(choice) FILTER (poll = 'hour_last3')), -1)::INT AS u_modal_hour_last3,
        coalesce(floor(avg(choice) FILTER (poll = 'hour_last7')), -1)::INT AS u_modal_hour_last7,
        coalesce(floor(avg(choice) FILTER (poll = 'hour_last14')), -1)::INT AS u_modal_hour_last14,
        coalesce(floor(avg(choice) FILTER (poll = 'weekday')), -1)::INT AS u_modal_weekday
    FROM winners
    GROUP BY snapshot, uid
), lagged AS (
    SELECT *, a_hour - hour + 24 AS hour_lag, CASE WHEN a_day - day < 100 THEN a_day - day END AS day_lag
    FROM answer_matches
), totals AS (
    SELECT snapshot, uid,
        count(DISTINCT aid) AS u_replies,
        coalesce(nullif(count(DISTINCT aid) FILTER (age < 3), 0), -1) AS u_replies_last3,
        coalesce(nullif(count(DISTINCT aid) FILTER (age < 7), 0), -1) AS u_replies_last7,
        coalesce(nullif(count(DISTINCT aid) FILTER (age < 14), 0), -1) AS u_replies_last14,
        coalesce(avg(hour_lag), -1) AS u_hour_lag_mean,
        coalesce(sum(hour_lag), -1)::BIGINT AS u_hour_lag_sum,
        coalesce(max(hour_lag), -1) AS u_hour_lag_max,
        coalesce(min(hour_lag), -1) AS u_hour_lag_min,
        coalesce(avg(day_lag), -1) AS u_day_lag_mean,
        coalesce(sum(day_lag), -1)::BIGINT AS u_day_lag_sum,
        coalesce(max(day_lag), -1) AS u_day_lag_max,
        coalesce(min(day_lag), -1) AS u_day_lag_min,
        avg(a_hour) AS u_mean_hour,
        coalesce(avg(a_hour) FILTER (age < 3), -1) AS u_mean_hour_last3,
        coalesce(avg(a_hour) FILTER (age < 7), -1) AS u_mean_hour_last7,
        coalesce(avg(a_hour) FILTER (age < 14), -1) AS u_mean_hour_last14,
        max(a_day) AS u_last_answer_day
    FROM lagged
    GROUP BY snapshot, uid
)
SELECT * EXCLUDE (u_last_answer_day), u_last_answer_day FROM totals JOIN modes USING (snapshot, uid)
