-- Reference result of duplicate_lines, appended to book_models.sql.
SELECT source_file, customer_profile_customer_id AS customer_id,
    account_activity_account_id AS account_id, count(*)::BIGINT AS n_rows,
    count(DISTINCT line_no)::BIGINT AS n_lines
FROM account_records GROUP BY source_file, transaction_description, customer_profile_customer_id, customer_profile_age, customer_profile_occupation, customer_profile_risk_tolerance, customer_profile_investment_goals, customer_profile_education_level, customer_profile_marital_status, customer_profile_dependents, customer_profile_region, customer_profile_financial_history, customer_profile_sector, customer_profile_income_level, customer_profile_employment_history, customer_profile_address, account_activity_customer_id, account_activity_account_id, account_activity_balance, account_activity_deposits, account_activity_withdrawals, account_activity_transfers, account_activity_international_transfers, account_activity_investments, account_activity_account_type, account_activity_transaction_threshold, loan_application_summary_loan_amount, loan_application_summary_loan_purpose, loan_application_summary_employment_status, loan_application_summary_loan_term, loan_application_summary_interest_rate, loan_application_summary_loan_status, time_series_data_dates, time_series_data_transactions, time_series_data_repayments HAVING count(*) >= 2
