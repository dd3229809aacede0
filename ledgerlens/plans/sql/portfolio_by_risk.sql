-- Reference result of portfolio_by_risk, appended to book_models.sql.
SELECT c.risk_tolerance, count(*)::BIGINT AS accounts,
    CAST(sum(f.balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(avg(f.balance) AS DOUBLE) AS avg_balance,
    CAST(sum(f.loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
    CAST(avg(f.deposits - f.withdrawals) AS DOUBLE) AS avg_net_flow,
    CASE WHEN sum(f.loan_amount) = 0 THEN NULL
         ELSE CAST(sum(f.loan_amount * f.interest_rate) AS DOUBLE) / CAST(sum(f.loan_amount) AS DOUBLE)
    END AS weighted_avg_interest_rate
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.risk_tolerance
