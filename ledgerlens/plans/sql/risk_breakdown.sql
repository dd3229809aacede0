-- Reference result of risk_breakdown, appended to book_models.sql.
SELECT risk_tolerance, count(*)::BIGINT AS accounts,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_loan_amount,
    CAST(avg(net_flow) AS DOUBLE) AS avg_net_flow,
    CAST(CASE risk_tolerance WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 4 END
         AS INTEGER) AS sort_order,
    coalesce(risk_tolerance IN ('High'), false) AS is_selected
FROM metrics GROUP BY risk_tolerance
