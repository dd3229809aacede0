-- Reference result of publish_model, appended to book_models.sql.
SELECT * FROM metrics
