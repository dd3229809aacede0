-- Reference result of normalize_selection, appended to book_models.sql.
, opts AS (
    SELECT coalesce(list(value ORDER BY value) FILTER (WHERE dimension = 'risk_tolerance'), []) AS risk_tolerance,
           coalesce(list(value ORDER BY value) FILTER (WHERE dimension = 'region'), []) AS region,
           coalesce(list(value ORDER BY value) FILTER (WHERE dimension = 'account_type'), []) AS account_type
    FROM options
), reqs AS (
    SELECT DISTINCT ON (request_id) * FROM filter_requests
), norm AS (
    SELECT r.request_id, r.session_id, r.requested_at, r.received_at,
        CASE WHEN r.risk_tolerances IS NULL OR len(r.risk_tolerances) = 0 THEN NULL
             WHEN len(list_filter(o.risk_tolerance, lambda x: NOT list_contains(r.risk_tolerances, x))) = 0 THEN NULL
             ELSE list_sort(list_distinct(r.risk_tolerances)) END AS risk_tolerances,
        CASE WHEN r.regions IS NULL OR len(r.regions) = 0 THEN NULL
             WHEN len(list_filter(o.region, lambda x: NOT list_contains(r.regions, x))) = 0 THEN NULL
             ELSE list_sort(list_distinct(r.regions)) END AS regions,
        CASE WHEN r.account_types IS NULL OR len(r.account_types) = 0 THEN NULL
             WHEN len(list_filter(o.account_type, lambda x: NOT list_contains(r.account_types, x))) = 0 THEN NULL
             ELSE list_sort(list_distinct(r.account_types)) END AS account_types
    FROM reqs r, opts o
)
SELECT request_id, risk_tolerances, regions, account_types FROM norm
