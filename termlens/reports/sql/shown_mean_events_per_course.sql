-- Rounds in integers, so that halves are exact.
WITH sums AS (SELECT courseid, sum(s_all) AS total, count(s_all) AS n FROM user_logs GROUP BY ALL),
cents AS (SELECT *, abs(100 * total) // n AS q, abs(100 * total) % n AS r FROM sums)
SELECT courseid,
       ((sign(total) * (q + (2 * r > n OR (2 * r = n AND q % 2 = 1))::INT))::BIGINT * 0.01)
           ::DECIMAL(12, 2) AS avg_events_shown
FROM cents
