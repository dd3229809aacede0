-- Reference result of unknown_filter_values, appended to book_models.sql.
, reqs AS (SELECT DISTINCT ON (request_id) * FROM filter_requests),
listed AS (
    SELECT DISTINCT request_id, 'risk_tolerance' AS dimension, unnest(risk_tolerances) AS value FROM reqs
    UNION ALL SELECT DISTINCT request_id, 'region', unnest(regions) FROM reqs
    UNION ALL SELECT DISTINCT request_id, 'account_type', unnest(account_types) FROM reqs
), unknown AS (
    SELECT dimension, value, count(DISTINCT request_id)::BIGINT AS n_requests FROM listed l
    WHERE value IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM options o WHERE o.dimension = l.dimension AND o.value = l.value)
    GROUP BY dimension, value
), guesses AS (
    SELECT u.dimension, u.value, count(o.value) AS m, min(o.value) AS option
    FROM unknown u LEFT JOIN options o ON o.dimension = u.dimension
     AND lower(regexp_replace(o.value, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(u.value, '^\s+|\s+$', '', 'g'))
    GROUP BY u.dimension, u.value
)
SELECT u.dimension, u.value, u.n_requests, CASE WHEN g.m = 1 THEN g.option END AS canonical
FROM unknown u JOIN guesses g ON u.dimension = g.dimension AND u.value = g.value
