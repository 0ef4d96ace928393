-- Sixteen dense codes and seven numbers in the unit range, fitted on both splits.
WITH codes AS (
    SELECT split, line_no, label,
        (dense_rank() OVER (ORDER BY coalesce(gender, '-1')) - 1)::INT AS gender_code,
        (dense_rank() OVER (ORDER BY coalesce(visit_freq, '-1')) - 1)::INT AS visit_freq_code,
        (dense_rank() OVER (ORDER BY coalesce(flag_a, -1)) - 1)::INT AS flag_a_code,
        (dense_rank() OVER (ORDER BY coalesce(flag_b, -1)) - 1)::INT AS flag_b_code,
        (dense_rank() OVER (ORDER BY coalesce(flag_c, -1)) - 1)::INT AS flag_c_code,
        (dense_rank() OVER (ORDER BY coalesce(flag_d, -1)) - 1)::INT AS flag_d_code,
        (dense_rank() OVER (ORDER BY coalesce(flag_e, -1)) - 1)::INT AS flag_e_code,
        (dense_rank() OVER (ORDER BY coalesce(cat_a, '-1')) - 1)::INT AS cat_a_code,
        (dense_rank() OVER (ORDER BY coalesce(cat_b, '-1')) - 1)::INT AS cat_b_code,
        (dense_rank() OVER (ORDER BY coalesce(cat_c, '-1')) - 1)::INT AS cat_c_code,
        (dense_rank() OVER (ORDER BY coalesce(cat_d, '-1')) - 1)::INT AS cat_d_code,
        (dense_rank() OVER (ORDER BY coalesce(cat_e, '-1')) - 1)::INT AS cat_e_code,
        (dense_rank() OVER (ORDER BY coalesce(interest_count, -1)) - 1)::INT AS interest_count_code,
        (dense_rank() OVER (ORDER BY coalesce(followed_overlap, -1)) - 1)::INT AS followed_overlap_code,
        (dense_rank() OVER (ORDER BY coalesce(topic_count, -1)) - 1)::INT AS topic_count_code,
        (dense_rank() OVER (ORDER BY coalesce(interest_overlap, -1)) - 1)::INT AS interest_overlap_code
    FROM count_feature_files
), numbers AS (
    SELECT split, line_no,
        coalesce(score, 0) AS score_scaled,
        coalesce(followed_count, 0) AS followed_count_scaled,
        coalesce(title_char_count, 0) AS title_char_count_scaled,
        coalesce(desc_char_count, 0) AS desc_char_count_scaled,
        coalesce(desc_word_count, 0) AS desc_word_count_scaled,
        coalesce(title_word_count, 0) AS title_word_count_scaled,
        coalesce(gap_days, 0) AS gap_days_scaled
    FROM count_feature_files
), scaled AS (
    SELECT split, line_no, coalesce(
        (COLUMNS('_scaled') - min(COLUMNS('_scaled')) OVER ())
        / nullif(max(COLUMNS('_scaled')) OVER () - min(COLUMNS('_scaled')) OVER (), 0), 0)
    FROM numbers
)
SELECT * FROM codes JOIN scaled USING (split, line_no)
