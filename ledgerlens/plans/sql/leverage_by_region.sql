-- Reference result of leverage_by_region, appended to book_models.sql.
, tiled AS (
    SELECT *, ntile(4) OVER (ORDER BY loan_to_income ASC NULLS LAST, customer_id ASC NULLS LAST,
                             account_id ASC NULLS LAST, risk_tolerance ASC NULLS LAST) AS quartile
    FROM metrics
)
SELECT region, count(*)::BIGINT AS accounts, CAST(avg(income_level) AS DOUBLE) AS avg_income,
    CAST(avg(loan_amount) AS DOUBLE) AS avg_loan_amount, avg(loan_to_income) AS avg_loan_to_income,
    avg(CASE WHEN quartile = 4 THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_top_quartile_leverage
FROM tiled GROUP BY region
