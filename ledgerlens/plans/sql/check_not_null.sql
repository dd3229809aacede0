-- Reference result of check_not_null, appended to book_models.sql.
SELECT * FROM staged WHERE interest_rate IS NULL
