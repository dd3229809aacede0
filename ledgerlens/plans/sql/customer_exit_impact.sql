, holdings AS (
    SELECT customer_id, coalesce(sum(balance) FILTER (balance >= 0), 0) AS held
    FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id
),
leaving AS (
    SELECT customer_id, row_number() OVER (ORDER BY held DESC, customer_id)
        <= ceil(count(*) OVER ()::DECIMAL(18,0) * 0.10) AS leaves FROM holdings
),
long AS (
    SELECT unnest([{'d': 'risk_tolerance', 'v': risk_tolerance}, {'d': 'region', 'v': region},
                   {'d': 'account_type', 'v': account_type}]) AS x, balance, loan_amount, deposits - withdrawals AS flow, leaves
    FROM staged JOIN leaving USING (customer_id)
)
SELECT x.d AS dimension, x.v AS value, count(*) AS accounts, coalesce(sum(balance), 0)::DECIMAL(28,2) AS total_balance,
    coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS total_loan_amount, coalesce(sum(flow), 0)::DECIMAL(29,2) AS total_net_flow,
    count(*) FILTER (leaves) AS lost_accounts, coalesce(sum(balance) FILTER (leaves), 0)::DECIMAL(28,2) AS lost_balance,
    coalesce(sum(loan_amount) FILTER (leaves), 0)::DECIMAL(28,2) AS lost_loan_amount,
    coalesce(sum(flow) FILTER (leaves), 0)::DECIMAL(29,2) AS lost_net_flow
FROM long GROUP BY x.d, x.v
