-- Reference result of account_version_changes, appended to book_models.sql.
, keyed AS (
    SELECT customer_profile_customer_id AS customer_id, account_activity_account_id AS account_id,
        source_file, line_no, as_of_date, account_activity_balance AS balance,
        row_number() OVER (PARTITION BY customer_profile_customer_id, account_activity_account_id
                           ORDER BY as_of_date ASC NULLS FIRST, line_no DESC, source_file ASC) AS first_rank,
        row_number() OVER (PARTITION BY customer_profile_customer_id, account_activity_account_id
                           ORDER BY as_of_date DESC NULLS LAST, line_no DESC, source_file DESC) AS last_rank
    FROM dated
    WHERE customer_profile_customer_id IS NOT NULL AND account_activity_account_id IS NOT NULL
)
SELECT customer_id, account_id, count(DISTINCT source_file)::BIGINT AS versions,
    min(as_of_date) AS first_as_of, max(as_of_date) AS last_as_of,
    max(CASE WHEN first_rank = 1 THEN balance END) AS first_balance,
    max(CASE WHEN last_rank = 1 THEN balance END) AS last_balance,
    CAST(max(CASE WHEN last_rank = 1 THEN balance END) - max(CASE WHEN first_rank = 1 THEN balance END) AS DECIMAL(19,2)) AS balance_change
FROM keyed GROUP BY customer_id, account_id HAVING count(DISTINCT source_file) >= 2
