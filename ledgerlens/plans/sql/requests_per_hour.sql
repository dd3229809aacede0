-- Reference result of requests_per_hour, appended to book_models.sql.
, reqs AS (SELECT DISTINCT ON (request_id) * FROM filter_requests)
SELECT (date_trunc('hour', requested_at AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS hour_start,
    count(*)::BIGINT AS requests
FROM reqs WHERE requested_at IS NOT NULL GROUP BY 1
