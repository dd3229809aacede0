-- A whole book and its metrics are built for every date.
, first_dates AS (
    SELECT source_file, min(as_of_date) AS day FROM extract_files GROUP BY source_file
),
dated_book AS (
    SELECT d.day AS book_day, customer_profile_customer_id AS c, account_activity_account_id AS a,
        customer_profile_region AS region, account_activity_balance AS balance
    FROM (SELECT DISTINCT as_of_date AS day FROM extract_files) d
    JOIN (lines JOIN first_dates USING (source_file)) s ON s.day <= d.day
    QUALIFY c IS NULL OR a IS NULL OR row_number() OVER (
        PARTITION BY d.day, c, a ORDER BY s.day DESC, source_file DESC, line_no DESC) = 1
),
dated_metrics AS (
    SELECT f.book_day, k.region, CASE WHEN f.balance >= 0 THEN f.balance END AS balance
    FROM dated_book f JOIN dated_book k ON f.c = k.c AND f.book_day = k.book_day
    JOIN dated_book p ON f.a = p.a AND f.book_day = p.book_day
),
placed AS (
    SELECT book_day, region, balance, count(balance) OVER g AS n,
        row_number() OVER (PARTITION BY book_day, region ORDER BY balance NULLS LAST) AS i
    FROM dated_metrics WINDOW g AS (PARTITION BY book_day, region)
)
SELECT book_day AS as_of_date, region, count(balance) AS accounts,
    sum(balance) FILTER (i > n - ceil(n::DECIMAL(18,0) * 0.10))::DOUBLE / nullif(sum(balance), 0)::DOUBLE AS top_10_share,
    2 * sum(i * balance::DOUBLE) / (any_value(n) * nullif(sum(balance), 0)::DOUBLE) - (any_value(n) + 1) / any_value(n) AS gini
FROM placed GROUP BY book_day, region
