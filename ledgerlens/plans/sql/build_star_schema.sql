, newest AS (
    SELECT l.*, row_number() OVER (ORDER BY day, l.source_file, line_no) AS age
    FROM lines l JOIN (SELECT source_file, min(as_of_date) AS day FROM extract_files GROUP BY source_file) d
        ON l.source_file = d.source_file
),
customers AS (
    SELECT customer_profile_customer_id AS customer_id,
        arg_max(customer_profile_risk_tolerance, age) FILTER (customer_profile_risk_tolerance IS NOT NULL) AS risk_tolerance,
        arg_max(customer_profile_region, age) FILTER (customer_profile_region IS NOT NULL) AS region,
        arg_max(customer_profile_income_level, age) FILTER (customer_profile_income_level IS NOT NULL) AS income_level
    FROM newest GROUP BY 1
),
accounts AS (
    SELECT account_activity_account_id AS account_id,
        arg_max(account_activity_account_type, age) FILTER (account_activity_account_type IS NOT NULL) AS account_type
    FROM newest GROUP BY 1
),
pairs AS (
    SELECT customer_profile_customer_id AS customer_id, account_activity_account_id AS account_id,
        account_activity_balance AS balance, account_activity_deposits AS deposits, account_activity_withdrawals AS withdrawals,
        account_activity_investments AS investments, loan_application_summary_loan_amount AS loan_amount,
        loan_application_summary_interest_rate AS interest_rate
    FROM newest WHERE customer_id IS NOT NULL AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, account_id ORDER BY age DESC) = 1
)
SELECT customer_id, account_id, risk_tolerance, region, account_type, balance, deposits, withdrawals, investments, loan_amount,
    interest_rate, income_level, (deposits - withdrawals)::DECIMAL(19,2) AS net_flow,
    loan_amount::DOUBLE / nullif(income_level, 0)::DOUBLE AS loan_to_income,
    loan_amount::DOUBLE / nullif(balance, 0)::DOUBLE AS loan_to_balance,
    investments::DOUBLE / nullif(balance, 0)::DOUBLE AS investment_to_balance
FROM pairs JOIN customers USING (customer_id) JOIN accounts USING (account_id)
