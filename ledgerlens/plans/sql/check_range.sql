-- Reference result of check_range, appended to book_models.sql.
SELECT * FROM staged WHERE balance IS NOT NULL AND balance < 0
