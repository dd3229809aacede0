-- Reference result of account_spine, appended to book_models.sql.
SELECT * FROM spine
