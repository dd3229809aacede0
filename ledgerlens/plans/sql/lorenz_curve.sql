-- Reference result of lorenz_curve, appended to book_models.sql.
, ordered AS (
    SELECT balance, row_number() OVER (PARTITION BY 1 ORDER BY balance) AS rn,
           count(*) OVER (PARTITION BY 1) AS n, sum(balance) OVER (PARTITION BY 1) AS total
    FROM nonneg
), cum AS (
    SELECT rn, n, total,
           sum(balance) OVER (PARTITION BY 1 ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_balance
    FROM ordered
)
SELECT rn::BIGINT AS rn, n::BIGINT AS n, rn::DOUBLE / n AS cum_pop_share,
    CASE WHEN total = 0 THEN NULL ELSE CAST(cum_balance AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_wealth_share
FROM cum
UNION ALL
SELECT 0, max(n), 0.0, CASE WHEN max(total) = 0 THEN NULL ELSE 0.0 END FROM cum HAVING count(*) > 0
