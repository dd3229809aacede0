-- Reference result of account_snapshot, appended to book_models.sql.
SELECT * FROM fact
