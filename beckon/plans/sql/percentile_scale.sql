-- Answer metrics scaled from their minimum to their exact 90th percentile.
WITH filled AS (
    SELECT aid,
        coalesce(word_count, 0)::DOUBLE AS word_count_scaled,
        coalesce(likes, 0)::DOUBLE AS likes_scaled,
        coalesce(comments, 0)::DOUBLE AS comments_scaled,
        coalesce(bookmarks, 0)::DOUBLE AS bookmarks_scaled,
        coalesce(thanks, 0)::DOUBLE AS thanks_scaled,
        coalesce(reports, 0)::DOUBLE AS reports_scaled
    FROM answers
)
SELECT aid,
    (COLUMNS('_scaled') - min(COLUMNS('_scaled')) OVER ())
    / nullif(quantile_cont(COLUMNS('_scaled'), 0.9) OVER () - min(COLUMNS('_scaled')) OVER (), 0)
FROM filled
