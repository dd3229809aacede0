-- Reference result of portfolio_overview, appended to book_models.sql.
SELECT
    count(*)::BIGINT AS accounts,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
    CASE WHEN sum(balance) = 0 THEN NULL
         ELSE CAST(sum(interest_rate * balance) AS DOUBLE) / CAST(sum(balance) AS DOUBLE)
    END AS weighted_avg_interest_rate,
    CAST(avg(net_flow) AS DOUBLE) AS avg_net_flow,
    CAST(sum(net_flow) AS DECIMAL(29,2)) AS total_net_flow
FROM metrics
