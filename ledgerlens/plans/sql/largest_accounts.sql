-- Reference result of largest_accounts, appended to book_models.sql.
, r AS (
    SELECT customer_id, account_id, risk_tolerance, region, account_type, balance,
        rank() OVER (ORDER BY balance DESC) AS rank, sum(balance) OVER () AS total
    FROM nonneg
)
SELECT customer_id, account_id, risk_tolerance, region, account_type, balance, rank::BIGINT AS rank,
    CASE WHEN total = 0 THEN NULL ELSE CAST(balance AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 100
