-- Reference result of dim_customer, appended to book_models.sql.
SELECT * FROM dim_customer
