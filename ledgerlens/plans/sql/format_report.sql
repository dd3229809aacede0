-- Reference result of format_report, appended to book_models.sql.
, kpi AS (
    SELECT c.risk_tolerance, count(*)::BIGINT AS accounts, sum(f.balance) AS total_balance,
        avg(f.balance)::DOUBLE AS avg_balance, sum(f.loan_amount) AS total_loan_amount,
        avg(f.deposits - f.withdrawals)::DOUBLE AS avg_net_flow,
        CASE WHEN sum(f.loan_amount) = 0 THEN NULL
             ELSE CAST(sum(f.loan_amount * f.interest_rate) AS DOUBLE) / CAST(sum(f.loan_amount) AS DOUBLE) END AS rate
    FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY c.risk_tolerance
)
SELECT coalesce(risk_tolerance, '-') AS risk_tolerance,
    format('{:,d}', accounts) AS accounts,
    CASE WHEN total_balance IS NULL THEN '-' ELSE '$' || format('{:,.0f}', total_balance::DOUBLE) END AS total_balance,
    CASE WHEN avg_balance IS NULL OR isnan(avg_balance) THEN '-' ELSE '$' || format('{:,.0f}', avg_balance) END AS avg_balance,
    CASE WHEN total_loan_amount IS NULL THEN '-' ELSE '$' || format('{:,.0f}', total_loan_amount::DOUBLE) END AS total_loan_amount,
    CASE WHEN avg_net_flow IS NULL OR isnan(avg_net_flow) THEN '-' ELSE '$' || format('{:,.0f}', avg_net_flow) END AS avg_net_flow,
    CASE WHEN rate IS NULL OR isnan(rate) THEN '-' ELSE format('{:.2f}', rate * 100) || '%' END AS weighted_avg_interest_rate
FROM kpi
