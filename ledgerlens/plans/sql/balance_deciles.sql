-- Reference result of balance_deciles, appended to book_models.sql.
, tiled AS (
    SELECT balance, ntile(10) OVER (ORDER BY balance DESC NULLS LAST) AS balance_decile FROM fact
)
SELECT balance_decile::BIGINT AS balance_decile, count(*)::BIGINT AS accounts,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance, CAST(avg(balance) AS DOUBLE) AS avg_balance
FROM tiled GROUP BY balance_decile
