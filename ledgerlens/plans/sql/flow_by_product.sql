-- Reference result of flow_by_product, appended to book_models.sql.
SELECT account_type, CAST(sum(net_flow) AS DECIMAL(29,2)) AS total_net_flow,
    count(*)::BIGINT AS accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM metrics GROUP BY account_type
