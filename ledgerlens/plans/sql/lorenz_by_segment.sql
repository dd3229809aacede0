-- Reference result of lorenz_by_segment, appended to book_models.sql.
, ordered AS (
    SELECT account_type, balance, row_number() OVER (PARTITION BY account_type ORDER BY balance) AS rn,
           count(*) OVER (PARTITION BY account_type) AS n, sum(balance) OVER (PARTITION BY account_type) AS total
    FROM nonneg
), cum AS (
    SELECT account_type, rn, n, total,
           sum(balance) OVER (PARTITION BY account_type ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_balance
    FROM ordered
)
SELECT account_type, rn::BIGINT AS rn, n::BIGINT AS n, rn::DOUBLE / n AS cum_pop_share,
    CASE WHEN total = 0 THEN NULL ELSE CAST(cum_balance AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_wealth_share
FROM cum
UNION ALL
SELECT account_type, 0, max(n), 0.0, CASE WHEN max(total) = 0 THEN NULL ELSE 0.0 END
FROM cum GROUP BY account_type
