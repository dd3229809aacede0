-- Reference result of enum_variants, appended to book_models.sql.
SELECT 'account_type' AS column_name, account_type AS value, CASE WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'checking' THEN 'checking' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'savings' THEN 'savings' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'credit' THEN 'credit' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'investment' THEN 'investment' END AS canonical,
    count(*)::BIGINT AS n_rows
FROM staged WHERE account_type IS NOT NULL AND account_type NOT IN ('checking', 'savings', 'credit', 'investment')
GROUP BY account_type HAVING CASE WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'checking' THEN 'checking' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'savings' THEN 'savings' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'credit' THEN 'credit' WHEN lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) = 'investment' THEN 'investment' END IS NOT NULL
UNION ALL
SELECT 'risk_tolerance' AS column_name, risk_tolerance AS value, CASE WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'low' THEN 'Low' WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'medium' THEN 'Medium' WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'high' THEN 'High' END AS canonical,
    count(*)::BIGINT AS n_rows
FROM staged WHERE risk_tolerance IS NOT NULL AND risk_tolerance NOT IN ('Low', 'Medium', 'High')
GROUP BY risk_tolerance HAVING CASE WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'low' THEN 'Low' WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'medium' THEN 'Medium' WHEN lower(regexp_replace(risk_tolerance, '^\s+|\s+$', '', 'g')) = 'high' THEN 'High' END IS NOT NULL
UNION ALL
SELECT 'loan_status' AS column_name, loan_status AS value, CASE WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'approved' THEN 'approved' WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'pending' THEN 'pending' WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'rejected' THEN 'rejected' END AS canonical,
    count(*)::BIGINT AS n_rows
FROM staged WHERE loan_status IS NOT NULL AND loan_status NOT IN ('approved', 'pending', 'rejected')
GROUP BY loan_status HAVING CASE WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'approved' THEN 'approved' WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'pending' THEN 'pending' WHEN lower(regexp_replace(loan_status, '^\s+|\s+$', '', 'g')) = 'rejected' THEN 'rejected' END IS NOT NULL
