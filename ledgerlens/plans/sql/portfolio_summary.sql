-- Reference result of portfolio_summary, appended to book_models.sql.
, seg AS (SELECT * FROM metrics WHERE risk_tolerance IN ('Low')
       OR NOT EXISTS (SELECT 1 FROM options o WHERE o.dimension = 'risk_tolerance' AND o.value NOT IN ('Low'))),
ov AS (SELECT count(*)::BIGINT AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance,
              CAST(avg(net_flow) AS DOUBLE) AS avg_net_flow FROM seg),
nn AS (SELECT balance FROM seg WHERE balance IS NOT NULL AND balance >= 0),
rk AS (SELECT CAST(balance AS DOUBLE) AS x, balance, row_number() OVER (ORDER BY balance DESC) AS rd,
              row_number() OVER (ORDER BY balance) AS i, count(*) OVER () AS n,
              sum(CAST(balance AS DOUBLE)) OVER () AS total FROM nn),
cs AS (SELECT CASE WHEN max(total) = 0 THEN NULL
                   ELSE CAST(sum(CASE WHEN rd <= ceil(n * 0.10) THEN balance ELSE 0 END) AS DOUBLE) / max(total) END AS top_10_share,
              CASE WHEN max(total) = 0 THEN NULL
                   ELSE 2 * sum(i * x) / (max(n) * max(total)) - (max(n) + 1.0) / max(n) END AS gini
       FROM rk HAVING count(*) > 0)
SELECT coalesce(ov.accounts, 0)::BIGINT AS accounts,
    CAST(coalesce(ov.total_balance, 0) AS DECIMAL(28,2)) AS total_balance,
    coalesce(ov.avg_net_flow, 0.0) AS avg_net_flow,
    CASE WHEN coalesce(ov.avg_net_flow, 0.0) > 0 THEN 'growing' ELSE 'shrinking' END AS flow_direction,
    cs.top_10_share, cs.gini,
    CASE WHEN cs.gini IS NULL OR isnan(cs.gini) THEN '-'
         WHEN cs.gini < 0.35 THEN 'Relatively even distribution'
         WHEN cs.gini < 0.55 THEN 'Moderate concentration'
         WHEN cs.gini < 0.70 THEN 'High concentration'
         ELSE 'Extreme concentration' END AS concentration_band,
    true AS filter_active
FROM ov LEFT JOIN cs ON true
