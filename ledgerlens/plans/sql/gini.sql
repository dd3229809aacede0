-- Reference result of gini, appended to book_models.sql.
, g_ranked AS (
    SELECT CAST(balance AS DOUBLE) AS x, row_number() OVER (PARTITION BY 1 ORDER BY balance) AS i,
           count(*) OVER (PARTITION BY 1) AS n, sum(CAST(balance AS DOUBLE)) OVER (PARTITION BY 1) AS total
    FROM nonneg
), g AS (
    SELECT CASE WHEN max(total) = 0 THEN NULL
                ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
    FROM g_ranked 
)
SELECT gini FROM g
