-- Reference result of check_unique_combination, appended to book_models.sql.
SELECT customer_id, account_id, count(*)::BIGINT AS n_rows FROM staged
GROUP BY customer_id, account_id HAVING count(*) > 1
