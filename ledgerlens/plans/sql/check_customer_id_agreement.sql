-- Reference result of check_customer_id_agreement, appended to book_models.sql.
SELECT source_file, line_no, customer_profile_customer_id AS customer_id,
    account_activity_customer_id AS account_customer_id
FROM book WHERE customer_profile_customer_id IS DISTINCT FROM account_activity_customer_id
