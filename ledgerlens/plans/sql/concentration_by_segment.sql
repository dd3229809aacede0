-- Reference result of concentration_by_segment, appended to book_models.sql.
, s_ranked_region AS (
    SELECT region AS value, CAST(balance AS DOUBLE) AS x, balance,
        row_number() OVER (PARTITION BY region ORDER BY balance) AS i,
        row_number() OVER (PARTITION BY region ORDER BY balance DESC) AS rd,
        count(*) OVER (PARTITION BY region) AS n, sum(CAST(balance AS DOUBLE)) OVER (PARTITION BY region) AS total
    FROM nonneg
), s_conc_region AS (
    SELECT value, max(n)::BIGINT AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE CAST(sum(CASE WHEN rd <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DOUBLE) / max(total) END AS top_10_share,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
    FROM s_ranked_region GROUP BY value
), s_all_region AS (SELECT DISTINCT region AS value FROM metrics), s_ranked_account_type AS (
    SELECT account_type AS value, CAST(balance AS DOUBLE) AS x, balance,
        row_number() OVER (PARTITION BY account_type ORDER BY balance) AS i,
        row_number() OVER (PARTITION BY account_type ORDER BY balance DESC) AS rd,
        count(*) OVER (PARTITION BY account_type) AS n, sum(CAST(balance AS DOUBLE)) OVER (PARTITION BY account_type) AS total
    FROM nonneg
), s_conc_account_type AS (
    SELECT value, max(n)::BIGINT AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE CAST(sum(CASE WHEN rd <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DOUBLE) / max(total) END AS top_10_share,
        CASE WHEN max(total) = 0 THEN NULL
             ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
    FROM s_ranked_account_type GROUP BY value
), s_all_account_type AS (SELECT DISTINCT account_type AS value FROM metrics)
SELECT 'region' AS dimension, a.value, coalesce(c.accounts, 0)::BIGINT AS accounts, c.total_balance, c.top_10_share, c.gini
FROM s_all_region a LEFT JOIN s_conc_region c ON a.value IS NOT DISTINCT FROM c.value
UNION ALL
SELECT 'account_type', a.value, coalesce(c.accounts, 0)::BIGINT, c.total_balance, c.top_10_share, c.gini
FROM s_all_account_type a LEFT JOIN s_conc_account_type c ON a.value IS NOT DISTINCT FROM c.value
