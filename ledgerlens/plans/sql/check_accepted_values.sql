-- Reference result of check_accepted_values, appended to book_models.sql.
SELECT account_type, count(*)::BIGINT AS n_rows FROM staged
WHERE account_type IS NOT NULL AND account_type NOT IN ('checking', 'savings', 'credit', 'investment')
GROUP BY account_type
