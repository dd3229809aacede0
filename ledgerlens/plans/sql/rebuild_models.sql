-- Reference result of rebuild_models, appended to book_models.sql.
SELECT 'staged_accounts' AS model, (SELECT count(*) FROM staged t)::BIGINT AS row_count
UNION ALL
SELECT 'dim_customer' AS model, (SELECT count(*) FROM dim_customer t)::BIGINT AS row_count
UNION ALL
SELECT 'dim_account' AS model, (SELECT count(*) FROM dim_account t)::BIGINT AS row_count
UNION ALL
SELECT 'account_snapshot' AS model, (SELECT count(*) FROM fact t)::BIGINT AS row_count
UNION ALL
SELECT 'account_metrics' AS model, (SELECT count(*) FROM metrics t)::BIGINT AS row_count
UNION ALL
SELECT 'kpi_portfolio_by_risk' AS model, (SELECT count(*) FROM (SELECT DISTINCT c.risk_tolerance FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id) t)::BIGINT AS row_count
UNION ALL
SELECT 'kpi_balance_deciles' AS model, (SELECT count(*) FROM (SELECT DISTINCT ntile(10) OVER (ORDER BY balance DESC NULLS LAST) AS d FROM fact) t)::BIGINT AS row_count
UNION ALL
SELECT 'kpi_wealth_concentration' AS model, (SELECT count(*) FROM (SELECT 1) t)::BIGINT AS row_count
UNION ALL
SELECT 'kpi_leverage_by_risk' AS model, (SELECT count(*) FROM (SELECT DISTINCT risk_tolerance FROM metrics) t)::BIGINT AS row_count
