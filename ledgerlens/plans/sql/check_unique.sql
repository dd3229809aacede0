-- Reference result of check_unique, appended to book_models.sql.
SELECT customer_id, count(*)::BIGINT AS n_rows FROM staged
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
