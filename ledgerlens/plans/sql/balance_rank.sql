-- Reference result of balance_rank, appended to book_models.sql.
SELECT customer_id, account_id, balance,
    row_number() OVER w AS rn, count(*) OVER () AS n,
    CAST(sum(balance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_balance
FROM nonneg
WINDOW w AS (ORDER BY balance, customer_id NULLS LAST, account_id NULLS LAST)
