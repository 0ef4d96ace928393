-- Accepted and declined invitations by weekday.
SELECT day % 7 AS weekday, count(*) FILTER (label = 1) AS accepted, count(*) FILTER (label = 0) AS declined,
    accepted / count(*) AS accepted_share, declined / count(*) AS declined_share
FROM labelled_invites
WHERE day IS NOT NULL
GROUP BY weekday
