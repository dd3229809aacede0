-- Reference result of decile_profile, appended to book_models.sql.
, tiled AS (
    SELECT balance, ntile(10) OVER (ORDER BY balance DESC) AS decile FROM nonneg
)
SELECT decile::BIGINT AS decile, count(*)::BIGINT AS accounts, min(balance) AS min_balance,
    CAST(avg(balance) AS DOUBLE) AS avg_balance, max(balance) AS max_balance,
    CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM tiled GROUP BY decile
