-- Reference result of filter_options, appended to book_models.sql.
SELECT dimension, value FROM options
