-- The base-10 logarithms of the positive answer metrics.
SELECT aid,
    CASE WHEN word_count > 0 THEN log10(word_count) END AS word_count_log,
    CASE WHEN likes > 0 THEN log10(likes) END AS likes_log,
    CASE WHEN comments > 0 THEN log10(comments) END AS comments_log,
    CASE WHEN bookmarks > 0 THEN log10(bookmarks) END AS bookmarks_log,
    CASE WHEN thanks > 0 THEN log10(thanks) END AS thanks_log,
    CASE WHEN reports > 0 THEN log10(reports) END AS reports_log
FROM answers
