-- Reference result of segment_overview_cube, appended to book_models.sql.
SELECT
    CASE WHEN grouping(risk_tolerance) = 1 THEN NULL ELSE risk_tolerance END AS risk_tolerance,
    CASE WHEN grouping(region) = 1 THEN NULL ELSE region END AS region,
    CASE WHEN grouping(account_type) = 1 THEN NULL ELSE account_type END AS account_type,
    grouping(risk_tolerance) = 1 AS all_risk, grouping(region) = 1 AS all_region,
    grouping(account_type) = 1 AS all_type,
    count(*)::BIGINT AS accounts,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
    CASE WHEN sum(balance) = 0 THEN NULL
         ELSE CAST(sum(interest_rate * balance) AS DOUBLE) / CAST(sum(balance) AS DOUBLE)
    END AS weighted_avg_interest_rate,
    CAST(avg(net_flow) AS DOUBLE) AS avg_net_flow,
    CAST(sum(net_flow) AS DECIMAL(29,2)) AS total_net_flow
FROM metrics GROUP BY CUBE (risk_tolerance, region, account_type)
