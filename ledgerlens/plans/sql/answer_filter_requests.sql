-- Reference result of answer_filter_requests, appended to book_models.sql.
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
), sels AS (
    SELECT risk_tolerances, regions, account_types, count(*)::BIGINT AS n_requests
    FROM norm GROUP BY ALL
), matched AS (
    SELECT s.risk_tolerances, s.regions, s.account_types, m.*
    FROM sels s JOIN metrics m
      ON (s.risk_tolerances IS NULL OR coalesce(list_contains(s.risk_tolerances, m.risk_tolerance), false))
     AND (s.regions IS NULL OR coalesce(list_contains(s.regions, m.region), false))
     AND (s.account_types IS NULL OR coalesce(list_contains(s.account_types, m.account_type), false))
), ov AS (
    SELECT risk_tolerances, regions, account_types, count(*)::BIGINT AS accounts,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
    CASE WHEN sum(balance) = 0 THEN NULL
         ELSE CAST(sum(interest_rate * balance) AS DOUBLE) / CAST(sum(balance) AS DOUBLE)
    END AS weighted_avg_interest_rate,
    CAST(avg(net_flow) AS DOUBLE) AS avg_net_flow,
    CAST(sum(net_flow) AS DECIMAL(29,2)) AS total_net_flow
    FROM matched GROUP BY risk_tolerances, regions, account_types
), rk AS (
    SELECT risk_tolerances, regions, account_types, balance, CAST(balance AS DOUBLE) AS x,
        row_number() OVER p_asc AS i, row_number() OVER p_desc AS rd,
        count(*) OVER p AS n, sum(CAST(balance AS DOUBLE)) OVER p AS total
    FROM matched WHERE balance IS NOT NULL AND balance >= 0
    WINDOW p AS (PARTITION BY risk_tolerances, regions, account_types),
           p_asc AS (PARTITION BY risk_tolerances, regions, account_types ORDER BY balance),
           p_desc AS (PARTITION BY risk_tolerances, regions, account_types ORDER BY balance DESC)
), cs AS (
    SELECT risk_tolerances, regions, account_types,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE CAST(sum(CASE WHEN rd <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DOUBLE) / max(total) END AS top_10_share,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
    FROM rk GROUP BY risk_tolerances, regions, account_types
), answers AS (
    SELECT s.risk_tolerances, s.regions, s.account_types, s.n_requests,
        coalesce(ov.accounts, 0)::BIGINT AS accounts, ov.total_balance, ov.total_loan_amount,
        ov.weighted_avg_interest_rate, ov.avg_net_flow, ov.total_net_flow, cs.top_10_share, cs.gini
    FROM sels s
    LEFT JOIN ov ON s.risk_tolerances IS NOT DISTINCT FROM ov.risk_tolerances
        AND s.regions IS NOT DISTINCT FROM ov.regions AND s.account_types IS NOT DISTINCT FROM ov.account_types
    LEFT JOIN cs ON s.risk_tolerances IS NOT DISTINCT FROM cs.risk_tolerances
        AND s.regions IS NOT DISTINCT FROM cs.regions AND s.account_types IS NOT DISTINCT FROM cs.account_types
)
SELECT n.request_id, a.accounts, a.total_balance, a.total_loan_amount, a.weighted_avg_interest_rate,
    a.avg_net_flow, a.total_net_flow, a.top_10_share, a.gini
FROM norm n JOIN answers a ON n.risk_tolerances IS NOT DISTINCT FROM a.risk_tolerances
    AND n.regions IS NOT DISTINCT FROM a.regions AND n.account_types IS NOT DISTINCT FROM a.account_types
