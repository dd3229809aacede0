-- Reference result of append_extracts, appended to book_models.sql.
SELECT * FROM appended
