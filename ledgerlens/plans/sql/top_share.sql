-- Reference result of top_share, appended to book_models.sql.
, ranked AS (
    SELECT balance, row_number() OVER (ORDER BY balance DESC) AS rn,
           count(*) OVER () AS n, sum(balance) OVER () AS total
    FROM nonneg
)
SELECT CAST(max(total) AS DECIMAL(28,2)) AS total_balance,
    CAST(sum(CASE WHEN rn <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DECIMAL(28,2)) AS top_10_balance,
    CASE WHEN max(total) = 0 THEN NULL
         ELSE CAST(sum(CASE WHEN rn <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DOUBLE)
              / CAST(max(total) AS DOUBLE) END AS top_10_share
FROM ranked HAVING count(*) > 0
