-- Targets with their history, the member's profile, and codes that are frequency-encoded over all targets.
WITH coded AS (
    SELECT t.*, uid_code, qid_code, m.* EXCLUDE (uid)
    FROM snapshot_targets AS t
    LEFT JOIN member_profile_features AS m USING (uid)
    JOIN label_encode_ids AS c ON c.split = t.snapshot AND c.line_no = t.line_no
), cells AS (
    SELECT snapshot, line_no, field, code
    FROM coded UNPIVOT INCLUDE NULLS (code FOR field IN (
        uid_code, qid_code, gender_code, visit_freq_code, cat_a_code, cat_b_code, cat_c_code,
        cat_d_code, cat_e_code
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
        max(merged::INT) FILTER (field = 'cat_a_code') AS cat_a_code,
        max(freq) FILTER (field = 'cat_a_code') AS cat_a_code_freq,
        max(merged::INT) FILTER (field = 'cat_b_code') AS cat_b_code,
        max(freq) FILTER (field = 'cat_b_code') AS cat_b_code_freq,
        max(merged::INT) FILTER (field = 'cat_c_code') AS cat_c_code,
        max(freq) FILTER (field = 'cat_c_code') AS cat_c_code_freq,
        max(merged::INT) FILTER (field = 'cat_d_code') AS cat_d_code,
        max(freq) FILTER (field = 'cat_d_code') AS cat_d_code_freq,
        max(merged::INT) FILTER (field = 'cat_e_code') AS cat_e_code,
        max(freq) FILTER (field = 'cat_e_code') AS cat_e_code_freq
    FROM scaled
    GROUP BY snapshot, line_no
), of_members AS (
    SELECT snapshot, id AS uid, COLUMNS('^.*_(?:count|sum|max|mean)$') AS 'u_\0'
    FROM answer_metric_stats WHERE entity = 'member'
), of_questions AS (
    SELECT snapshot, id AS qid, COLUMNS('^.*_(?:count|sum|max|mean)$') AS 'q_\0'
    FROM answer_metric_stats WHERE entity = 'question'
)
SELECT *
FROM invite_history_lookup
JOIN (SELECT snapshot, line_no, day, hour, day % 7 AS weekday, COLUMNS('^flag_'), score FROM coded)
    USING (snapshot, line_no)
JOIN encoded USING (snapshot, line_no)
LEFT JOIN of_members USING (snapshot, uid)
LEFT JOIN of_questions USING (snapshot, qid)
