-- Reference result of session_windows, appended to book_models.sql.
, reqs AS (
    SELECT DISTINCT ON (request_id) * FROM filter_requests WHERE requested_at IS NOT NULL
), gaps AS (
    SELECT session_id, requested_at,
        CASE WHEN lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at) IS NULL
               OR requested_at - lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at) > INTERVAL 30 MINUTE
             THEN 1 ELSE 0 END AS starts
    FROM reqs
), bursts AS (
    SELECT *, sum(starts) OVER (PARTITION BY session_id ORDER BY requested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM gaps
)
SELECT session_id, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*)::BIGINT AS requests
FROM bursts GROUP BY session_id, burst
