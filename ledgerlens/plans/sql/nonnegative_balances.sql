-- Reference result of nonnegative_balances, appended to book_models.sql.
SELECT * FROM nonneg
