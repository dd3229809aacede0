-- Reference result of current_book, appended to book_models.sql.
SELECT * FROM book
