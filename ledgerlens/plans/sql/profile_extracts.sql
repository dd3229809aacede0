-- Reference result of profile_extracts, appended to book_models.sql.
SELECT source_file, column_name, count(*)::BIGINT AS n_rows,
    count(*) FILTER (value IS NULL)::BIGINT AS n_null, count(DISTINCT value)::BIGINT AS n_distinct,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (
    SELECT source_file, column_name, value,
        CASE WHEN column_name IN (SELECT column_name FROM (DESCRIBE account_records)
                                  WHERE column_type <> 'VARCHAR')
            THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM (SELECT source_file, COLUMNS(* EXCLUDE (source_file, line_no))::VARCHAR FROM lines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
GROUP BY source_file, column_name
