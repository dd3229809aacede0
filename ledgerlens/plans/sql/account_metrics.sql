-- Reference result of account_metrics, appended to book_models.sql.
SELECT * FROM metrics
