-- Money and counts are formatted as in the dashboard: halves round to even, commas group thousands.
, reports AS (
    SELECT NULL::VARCHAR AS region UNION ALL SELECT value FROM options WHERE dimension = 'region'
),
selected AS (
    SELECT r.region AS report, m.* FROM reports r LEFT JOIN metrics m
        ON r.region IS NULL OR m.region = r.region OR (SELECT count(*) FROM options WHERE dimension = 'region') = 1
),
ranked AS (
    SELECT report, balance, row_number() OVER w AS i, count(*) OVER (PARTITION BY report) AS n,
        ntile(10) OVER (PARTITION BY report ORDER BY balance DESC) AS decile
    FROM selected WHERE balance >= 0 WINDOW w AS (PARTITION BY report ORDER BY balance)
),
shares AS (
    SELECT report, sum(balance) AS total, sum(balance) FILTER (i > n - ceil(n::DECIMAL(18,0) * 0.10)) AS top,
        2 * sum(i * balance::DOUBLE) / (any_value(n) * nullif(sum(balance), 0)::DOUBLE) - (any_value(n) + 1) / any_value(n) AS gini
    FROM ranked GROUP BY report
),
cards AS (
    SELECT report, count(customer_id) AS accounts, coalesce(sum(balance), 0) AS total_balance, sum(loan_amount) AS total_loan_amount,
        sum(interest_rate * balance)::DOUBLE / nullif(sum(balance), 0)::DOUBLE AS rate, coalesce(sum(net_flow), 0) AS total_net_flow,
        coalesce(sum(net_flow)::DOUBLE / count(net_flow), 0) AS avg_net_flow
    FROM selected GROUP BY report
),
labelled AS (
    SELECT c.*, s.top, s.top::DOUBLE / nullif(s.total, 0)::DOUBLE AS share, s.gini, s.report IS NOT NULL OR s.total IS NOT NULL AS has_shares,
        CASE WHEN gini IS NULL THEN '-' WHEN gini < 0.35 THEN 'Relatively even distribution' WHEN gini < 0.55 THEN 'Moderate concentration'
             WHEN gini < 0.70 THEN 'High concentration' ELSE 'Extreme concentration' END AS band
    FROM cards c LEFT JOIN shares s ON c.report IS NOT DISTINCT FROM s.report
),
items AS (
    SELECT report, unnest([
        {'item': 'accounts', 'value': format('{:,}', accounts)},
        {'item': 'total_balance', 'value': '$' || format('{:,}', round_even(total_balance, 0)::BIGINT)},
        {'item': 'total_loan_amount', 'value': '$' || format('{:,}', round_even(total_loan_amount, 0)::BIGINT)},
        {'item': 'weighted_avg_interest_rate', 'value': printf('%.2f%%', rate * 100)},
        {'item': 'total_net_flow', 'value': '$' || format('{:,}', round_even(total_net_flow, 0)::BIGINT)},
        {'item': 'avg_net_flow', 'value': '$' || format('{:,}', round_even(avg_net_flow, 0)::BIGINT)},
        {'item': 'top_10_balance', 'value': '$' || format('{:,}', round_even(top, 0)::BIGINT)},
        {'item': 'top_10_share', 'value': printf('%.2f%%', share * 100)},
        {'item': 'gini', 'value': printf('%.3f', gini) || ' - ' || band},
        {'item': 'summary', 'value': concat(
            'The portfolio currently holds ', format('{:,}', accounts), ' accounts with a combined balance of $',
            format('{:,}', round_even(total_balance, 0)::BIGINT), '. On average, accounts are ',
            CASE WHEN avg_net_flow > 0 THEN 'growing' ELSE 'shrinking' END, ' - net contributions are $',
            format('{:,}', round_even(avg_net_flow, 0)::BIGINT), ' per account.',
            CASE WHEN has_shares THEN concat(' Balance distribution shows ', lower(band), ': the top 10% of accounts hold ',
                coalesce(printf('%.2f%%', share * 100), '-'), ' of total assets.') END,
            CASE WHEN report IS NOT NULL THEN ' You are viewing a filtered subset of the portfolio.' END)}]) AS x
    FROM labelled
    UNION ALL
    SELECT report, unnest([
        {'item': 'D' || decile || ' min_balance', 'value': '$' || format('{:,}', round_even(min(balance), 0)::BIGINT)},
        {'item': 'D' || decile || ' avg_balance', 'value': '$' || format('{:,}', round_even(sum(balance)::DOUBLE / count(*), 0)::BIGINT)},
        {'item': 'D' || decile || ' max_balance', 'value': '$' || format('{:,}', round_even(max(balance), 0)::BIGINT)},
        {'item': 'D' || decile || ' total_balance', 'value': '$' || format('{:,}', round_even(sum(balance), 0)::BIGINT)}]) AS x
    FROM ranked GROUP BY report, decile
)
SELECT report AS region, x.item AS item, coalesce(x.value, '-') AS value FROM items
