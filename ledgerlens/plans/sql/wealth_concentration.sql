-- Reference result of wealth_concentration, appended to book_models.sql.
, tiled AS (
    SELECT balance, ntile(10) OVER (ORDER BY balance DESC NULLS LAST) AS balance_decile FROM fact
)
SELECT CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
    CAST(CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN balance_decile = 1 THEN balance ELSE 0 END), 0) END
         AS DECIMAL(28,2)) AS top_10_balance,
    CASE WHEN sum(balance) = 0 THEN NULL
         ELSE CAST(sum(CASE WHEN balance_decile = 1 THEN balance ELSE 0 END) AS DOUBLE)
              / CAST(sum(balance) AS DOUBLE) END AS top_10_share
FROM tiled
