-- Reference result of raw_csv_roundtrip, appended to book_models.sql.
SELECT * FROM account_records
