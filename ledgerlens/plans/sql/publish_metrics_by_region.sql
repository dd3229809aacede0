-- Reference result of publish_metrics_by_region, appended to book_models.sql.
SELECT * FROM metrics
