-- Reference result of lorenz_sampled, appended to book_models.sql.
, ordered AS (
    SELECT balance, row_number() OVER (PARTITION BY 1 ORDER BY balance) AS rn,
           count(*) OVER (PARTITION BY 1) AS n, sum(balance) OVER (PARTITION BY 1) AS total
    FROM nonneg
), cum AS (
    SELECT rn, n, total,
           sum(balance) OVER (PARTITION BY 1 ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_balance
    FROM ordered
), points AS (
    SELECT j, CAST(ceil(j * (SELECT max(n) FROM cum) / 100.0) AS BIGINT) AS rn
    FROM range(1, 101) t(j) WHERE (SELECT count(*) FROM cum) > 0
)
SELECT p.j::INTEGER AS j, p.rn, p.j / 100.0 AS cum_pop_share,
    CASE WHEN c.total = 0 THEN NULL ELSE CAST(c.cum_balance AS DOUBLE) / CAST(c.total AS DOUBLE) END AS cum_wealth_share
FROM points p JOIN cum c ON c.rn = p.rn
UNION ALL
SELECT 0, 0, 0.0, CASE WHEN max(total) = 0 THEN NULL ELSE 0.0 END FROM cum HAVING count(*) > 0
