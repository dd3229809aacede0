, first_dates AS (
    SELECT source_file, min(as_of_date) AS day FROM extract_files GROUP BY source_file
),
daily AS (
    SELECT DISTINCT ON (customer_id, day)
        customer_profile_customer_id AS customer_id, day,
        {'age': customer_profile_age, 'occupation': customer_profile_occupation,
         'risk_tolerance': customer_profile_risk_tolerance, 'investment_goals': customer_profile_investment_goals,
         'education_level': customer_profile_education_level, 'marital_status': customer_profile_marital_status,
         'dependents': customer_profile_dependents, 'region': customer_profile_region,
         'sector': customer_profile_sector, 'income_level': customer_profile_income_level,
         'employment_history': customer_profile_employment_history,
         'employment_status': loan_application_summary_employment_status,
         'financial_history': customer_profile_financial_history} AS p
    FROM lines JOIN first_dates USING (source_file)
    WHERE customer_profile_customer_id IS NOT NULL
    ORDER BY customer_id, day, source_file DESC, line_no DESC
),
compared AS (
    SELECT *, row_number() OVER w = 1 OR p IS DISTINCT FROM lag(p) OVER w AS is_new
    FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, p.age, p.occupation, p.risk_tolerance, p.investment_goals, p.education_level,
    p.marital_status, p.dependents, p.region, p.sector, p.income_level, p.employment_history,
    p.employment_status, p.financial_history, day AS valid_from,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) IS NULL AS is_current
FROM compared WHERE is_new
