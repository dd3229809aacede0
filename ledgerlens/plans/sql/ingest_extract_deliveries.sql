-- Reference result of ingest_extract_deliveries, appended to book_models.sql.
, ordered AS (
    SELECT *, row_number() OVER (ORDER BY delivered_at, delivery_id) AS delivery_rank,
        row_number() OVER (PARTITION BY source_file ORDER BY delivered_at, delivery_id) AS file_seen
    FROM extract_files
), found AS (
    SELECT source_file, count(DISTINCT line_no) AS lines_found FROM account_records GROUP BY source_file
), classified AS (
    SELECT o.delivery_id, o.source_file, o.as_of_date, o.delivery_rank::BIGINT AS delivery_rank,
        coalesce(f.lines_found, 0)::BIGINT AS lines_found, o.declared_rows::BIGINT AS declared_rows,
        CASE WHEN o.file_seen > 1 THEN 'duplicate'
             WHEN o.declared_rows IS NULL THEN 'no_trailer'
             WHEN o.declared_rows <> coalesce(f.lines_found, 0) THEN 'count_mismatch'
             ELSE 'loaded' END AS status
    FROM ordered o LEFT JOIN found f ON o.source_file = f.source_file
)
SELECT *, CASE WHEN status = 'duplicate' THEN 0 ELSE lines_found END::BIGINT AS rows_loaded FROM classified
