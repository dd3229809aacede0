-- Reference result of stage_accounts, appended to book_models.sql.
SELECT * FROM staged
