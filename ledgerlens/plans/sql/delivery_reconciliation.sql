-- Reference result of delivery_reconciliation, appended to book_models.sql.
, manifest AS (
    SELECT source_file, min(as_of_date) AS as_of_date, count(*)::BIGINT AS deliveries,
        min(delivered_at) AS first_delivered_at, max(declared_rows)::BIGINT AS declared_rows
    FROM extract_files GROUP BY source_file
), landed AS (
    SELECT source_file, count(DISTINCT line_no)::BIGINT AS lines_found, count(*)::BIGINT AS rows_landed
    FROM account_records GROUP BY source_file
)
SELECT m.source_file, m.as_of_date, m.deliveries, m.first_delivered_at,
    CAST(floor((epoch_us(m.first_delivered_at) - epoch_us(CAST(m.as_of_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS days_late,
    m.declared_rows, coalesce(l.lines_found, 0)::BIGINT AS lines_found,
    coalesce(l.rows_landed, 0)::BIGINT AS rows_landed,
    CASE WHEN m.declared_rows IS NULL THEN 'no_trailer'
         WHEN m.declared_rows <> coalesce(l.lines_found, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM manifest m LEFT JOIN landed l ON m.source_file = l.source_file
