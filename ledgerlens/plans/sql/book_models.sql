-- Shared CTEs: the current book and its models, computed from the raw tables
-- account_records and extract_files. Query files append their own SELECT.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM account_records
),
file_dates AS (
    SELECT source_file, max(as_of_date) AS as_of_date FROM extract_files GROUP BY source_file
),
dated AS (
    SELECT l.*, d.as_of_date
    FROM lines l LEFT JOIN file_dates d ON l.source_file = d.source_file
),
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_profile_customer_id, account_activity_account_id
        ORDER BY as_of_date DESC NULLS LAST, source_file DESC, line_no DESC) AS version_rank
    FROM dated
    WHERE customer_profile_customer_id IS NOT NULL AND account_activity_account_id IS NOT NULL
),
book AS (
    SELECT * EXCLUDE (as_of_date, version_rank) FROM versions WHERE version_rank = 1
    UNION ALL
    SELECT * EXCLUDE (as_of_date) FROM dated
    WHERE customer_profile_customer_id IS NULL OR account_activity_account_id IS NULL
),
staged AS (
    SELECT
        transaction_description,
        customer_profile_customer_id AS customer_id,
        customer_profile_age AS age,
        customer_profile_occupation AS occupation,
        customer_profile_risk_tolerance AS risk_tolerance,
        customer_profile_investment_goals AS investment_goals,
        customer_profile_education_level AS education_level,
        customer_profile_marital_status AS marital_status,
        customer_profile_dependents AS dependents,
        customer_profile_region AS region,
        customer_profile_financial_history AS financial_history,
        customer_profile_sector AS sector,
        customer_profile_income_level AS income_level,
        customer_profile_employment_history AS employment_history,
        customer_profile_address AS address,
        account_activity_account_id AS account_id,
        account_activity_balance AS balance,
        account_activity_deposits AS deposits,
        account_activity_withdrawals AS withdrawals,
        account_activity_transfers AS transfers,
        account_activity_international_transfers AS international_transfers,
        account_activity_investments AS investments,
        account_activity_account_type AS account_type,
        account_activity_transaction_threshold AS transaction_threshold,
        loan_application_summary_loan_amount AS loan_amount,
        loan_application_summary_loan_purpose AS loan_purpose,
        loan_application_summary_employment_status AS employment_status,
        loan_application_summary_loan_term AS loan_term,
        loan_application_summary_interest_rate AS interest_rate,
        loan_application_summary_loan_status AS loan_status,
        time_series_data_dates AS ts_dates,
        time_series_data_transactions AS ts_transactions,
        time_series_data_repayments AS ts_repayments
    FROM book
),
appended AS (
    SELECT
        source_file,
        line_no,
        transaction_description,
        customer_profile_customer_id AS customer_id,
        customer_profile_age AS age,
        customer_profile_occupation AS occupation,
        customer_profile_risk_tolerance AS risk_tolerance,
        customer_profile_investment_goals AS investment_goals,
        customer_profile_education_level AS education_level,
        customer_profile_marital_status AS marital_status,
        customer_profile_dependents AS dependents,
        customer_profile_region AS region,
        customer_profile_financial_history AS financial_history,
        customer_profile_sector AS sector,
        customer_profile_income_level AS income_level,
        customer_profile_employment_history AS employment_history,
        customer_profile_address AS address,
        account_activity_account_id AS account_id,
        account_activity_balance AS balance,
        account_activity_deposits AS deposits,
        account_activity_withdrawals AS withdrawals,
        account_activity_transfers AS transfers,
        account_activity_international_transfers AS international_transfers,
        account_activity_investments AS investments,
        account_activity_account_type AS account_type,
        account_activity_transaction_threshold AS transaction_threshold,
        loan_application_summary_loan_amount AS loan_amount,
        loan_application_summary_loan_purpose AS loan_purpose,
        loan_application_summary_employment_status AS employment_status,
        loan_application_summary_loan_term AS loan_term,
        loan_application_summary_interest_rate AS interest_rate,
        loan_application_summary_loan_status AS loan_status,
        time_series_data_dates AS ts_dates,
        time_series_data_transactions AS ts_transactions,
        time_series_data_repayments AS ts_repayments
    FROM account_records
),
dim_customer AS (
    SELECT customer_id, age, occupation, risk_tolerance, investment_goals, education_level,
           marital_status, dependents, region, sector, income_level, employment_history,
           employment_status, financial_history
    FROM staged
),
dim_account AS (
    SELECT account_id, account_type, transaction_threshold FROM staged
),
fact AS (
    SELECT customer_id, account_id, balance, deposits, withdrawals, transfers,
           international_transfers, investments, loan_amount, interest_rate, loan_purpose,
           loan_term, loan_status, transaction_description, ts_dates, ts_transactions,
           ts_repayments
    FROM staged
),
spine AS (
    SELECT f.customer_id, f.account_id, c.risk_tolerance, c.region, a.account_type,
           f.balance, f.deposits, f.withdrawals, f.investments, f.loan_amount,
           f.interest_rate, c.income_level
    FROM fact f
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_account a ON f.account_id = a.account_id
),
metrics AS (
    SELECT *,
        CAST(deposits - withdrawals AS DECIMAL(19,2)) AS net_flow,
        CASE WHEN income_level = 0 THEN NULL
             ELSE CAST(loan_amount AS DOUBLE) / CAST(income_level AS DOUBLE) END AS loan_to_income,
        CASE WHEN balance = 0 THEN NULL
             ELSE CAST(loan_amount AS DOUBLE) / CAST(balance AS DOUBLE) END AS loan_to_balance,
        CASE WHEN balance = 0 THEN NULL
             ELSE CAST(investments AS DOUBLE) / CAST(balance AS DOUBLE) END AS investment_to_balance
    FROM spine
),
nonneg AS (
    SELECT * FROM metrics WHERE balance IS NOT NULL AND balance >= 0
),
options AS (
    SELECT 'risk_tolerance' AS dimension, risk_tolerance AS value FROM metrics
    WHERE risk_tolerance IS NOT NULL
    UNION
    SELECT 'region', region FROM metrics WHERE region IS NOT NULL
    UNION
    SELECT 'account_type', account_type FROM metrics WHERE account_type IS NOT NULL
)
