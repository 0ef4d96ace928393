-- Targets with profile, reply and habit features, and codes that are frequency-encoded over both logs.
WITH coded AS (
    SELECT *, split AS snapshot, day % 7 AS weekday, q_day % 7 AS q_weekday
    FROM ingest_invites
    JOIN label_encode_ids USING (split, line_no, qid, uid)
    LEFT JOIN member_profile_features USING (uid)
    LEFT JOIN question_profile_features USING (qid)
), cells AS (
    SELECT snapshot, line_no, field, code
    FROM coded UNPIVOT INCLUDE NULLS (code FOR field IN (
        uid_code, qid_code, gender_code, visit_freq_code, flag_a_code, flag_b_code, flag_c_code,
        flag_d_code, flag_e_code, cat_a_code, cat_b_code, cat_c_code, cat_d_code, cat_e_code, hour,
        weekday, q_day, q_hour, q_weekday
    ))
), merged AS (
    SELECT *, if(count(code) OVER (PARTITION BY field, code) >= 2, code + 1, 0) AS merged FROM cells
), scaled AS (
    SELECT *, (n - min(n) OVER f) / nullif(max(n) OVER f - min(n) OVER f, 0) AS freq
    FROM (SELECT *, count(*) OVER (PARTITION BY field, merged) AS n FROM merged)
    WINDOW f AS (PARTITION BY field)
), encoded AS (
    SELECT snapshot, line_no,
        max(merged) FILTER (field = 'uid_code') AS uid_code,
        max(freq) FILTER (field = 'uid_code') AS uid_code_freq,
        max(merged) FILTER (field = 'qid_code') AS qid_code,
        max(freq) FILTER (field = 'qid_code') AS qid_code_freq,
        max(merged::INT) FILTER (field = 'gender_code') AS gender_code,
        max(freq) FILTER (field = 'gender_code') AS gender_code_freq,
        max(merged::INT) FILTER (field = 'visit_freq_code') AS visit_freq_code,
        max(freq) FILTER (field = 'visit_freq_code') AS visit_freq_code_freq,
        max(merged::INT) FILTER (field = 'flag_a_code') AS flag_a_code,
        max(freq) FILTER (field = 'flag_a_code') AS flag_a_code_freq,
        max(merged::INT) FILTER (field = 'flag_b_code') AS flag_b_code,
        max(freq) FILTER (field = 'flag_b_code') AS flag_b_code_freq,
        max(merged::INT) FILTER (field = 'flag_c_code') AS flag_c_code,
        max(freq) FILTER (field = 'flag_c_code') AS flag_c_code_freq,
        max(merged::INT) FILTER (field = 'flag_d_code') AS flag_d_code,
        max(freq) FILTER (field = 'flag_d_code') AS flag_d_code_freq,
        max(merged::INT) FILTER (field = 'flag_e_code') AS flag_e_code,
        max(freq) FILTER (field = 'flag_e_code') AS flag_e_code_freq,
        max(merged::INT) FILTER (field = 'cat_a_code') AS cat_a_code,
        max(freq) FILTER (field = 'cat_a_code') AS cat_a_code_freq,
        max(merged::INT) FILTER (field = 'cat_b_code') AS cat_b_code,
        max(freq) FILTER (field = 'cat_b_code') AS cat_b_code_freq,
        max(merged::INT) FILTER (field = 'cat_c_code') AS cat_c_code,
        max(freq) FILTER (field = 'cat_c_code') AS cat_c_code_freq,
        max(merged::INT) FILTER (field = 'cat_d_code') AS cat_d_code,
        max(freq) FILTER (field = 'cat_d_code') AS cat_d_code_freq,
        max(merged::INT) FILTER (field = 'cat_e_code') AS cat_e_code,
        max(freq) FILTER (field = 'cat_e_code') AS cat_e_code_freq,
        max(merged::INT) FILTER (field = 'hour') AS hour,
        max(freq) FILTER (field = 'hour') AS hour_freq,
        max(merged::INT) FILTER (field = 'weekday') AS weekday,
        max(freq) FILTER (field = 'weekday') AS weekday_freq,
        max(merged::INT) FILTER (field = 'q_day') AS q_day,
        max(freq) FILTER (field = 'q_day') AS q_day_freq,
        max(merged::INT) FILTER (field = 'q_hour') AS q_hour,
        max(freq) FILTER (field = 'q_hour') AS q_hour_freq,
        max(merged::INT) FILTER (field = 'q_weekday') AS q_weekday,
        max(freq) FILTER (field = 'q_weekday') AS q_weekday_freq
    FROM scaled
    GROUP BY snapshot, line_no
), of_members AS (
    SELECT uid, score, followed_count, interest_count, interest_min, interest_max, interest_mean, interest_std
    FROM member_profile_features
)
SELECT * EXCLUDE (cutoff, q_last_answer_day, u_last_answer_day),
    cutoff - q_last_answer_day AS q_days_since_answer, cutoff - u_last_answer_day AS u_days_since_answer
FROM (SELECT snapshot, line_no, qid, uid, label FROM snapshot_targets)
JOIN snapshots USING (snapshot)
JOIN encoded USING (snapshot, line_no)
JOIN pair_topic_features USING (uid, qid)
LEFT JOIN of_members USING (uid)
LEFT JOIN question_recent_answers USING (snapshot, qid)
LEFT JOIN user_answer_habits USING (snapshot, uid)
