-- Reference result of dedupe_requests, appended to book_models.sql.
SELECT DISTINCT ON (request_id) * FROM filter_requests
