-- Reference result of dim_account, appended to book_models.sql.
SELECT * FROM dim_account
