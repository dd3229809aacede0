-- Reference result of concentration_band, appended to book_models.sql.
, g_ranked AS (
    SELECT region, CAST(balance AS DOUBLE) AS x, row_number() OVER (PARTITION BY region ORDER BY balance) AS i,
           count(*) OVER (PARTITION BY region) AS n, sum(CAST(balance AS DOUBLE)) OVER (PARTITION BY region) AS total
    FROM nonneg
), g AS (
    SELECT region, CASE WHEN max(total) = 0 THEN NULL
                ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
    FROM g_ranked GROUP BY region
)
, regions AS (SELECT DISTINCT region FROM metrics)
SELECT r.region, g.gini,
    CASE WHEN g.gini IS NULL OR isnan(g.gini) THEN '-'
         WHEN g.gini < 0.35 THEN 'Relatively even distribution'
         WHEN g.gini < 0.55 THEN 'Moderate concentration'
         WHEN g.gini < 0.70 THEN 'High concentration'
         ELSE 'Extreme concentration' END AS concentration_band
FROM regions r LEFT JOIN g ON r.region IS NOT DISTINCT FROM g.region
