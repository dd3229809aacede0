-- A whole book is built for every date and compared with the one before.
, first_dates AS (
    SELECT source_file, min(as_of_date) AS day FROM extract_files GROUP BY source_file
),
days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS previous
    FROM (SELECT DISTINCT as_of_date AS day FROM extract_files)
),
sent AS (
    SELECT day, source_file, line_no, customer_profile_customer_id AS c, account_activity_account_id AS a,
        customer_profile_region AS region, coalesce(account_activity_balance, 0) AS balance
    FROM lines JOIN first_dates USING (source_file)
),
dated_book AS (
    SELECT d.day AS book_day, s.*, CASE WHEN c IS NULL OR a IS NULL THEN source_file || ' ' || line_no
                                   ELSE c || '/' || a END AS account
    FROM days d JOIN sent s ON s.day <= d.day
    QUALIFY c IS NULL OR a IS NULL OR row_number() OVER (
        PARTITION BY d.day, c, a ORDER BY s.day DESC, source_file DESC, line_no DESC) = 1
),
compared AS (
    SELECT d.day, n.account IS NOT NULL AS is_now, o.account IS NOT NULL AS was,
        n.region AS region, o.region AS old_region, n.balance AS balance, o.balance AS old_balance
    FROM days d JOIN dated_book n ON n.book_day = d.day
    LEFT JOIN dated_book o ON o.book_day = d.previous AND o.account = n.account
),
parts AS (
    SELECT day, region, 0 AS opening, (NOT was)::INT AS new_accounts, CASE WHEN was THEN 0 ELSE balance END AS new_balance,
        CASE WHEN was AND region IS DISTINCT FROM old_region THEN old_balance ELSE 0 END AS moved,
        CASE WHEN was THEN balance - old_balance ELSE 0 END AS changed, balance AS closing FROM compared
    UNION ALL
    SELECT day, old_region, old_balance, 0, 0, CASE WHEN region IS DISTINCT FROM old_region THEN -old_balance ELSE 0 END, 0, 0
    FROM compared WHERE was
)
SELECT day AS as_of_date, region, sum(opening)::DECIMAL(28,2) AS opening_balance, sum(new_accounts)::BIGINT AS new_accounts,
    sum(new_balance)::DECIMAL(28,2) AS new_balance, sum(moved)::DECIMAL(28,2) AS moved_balance,
    sum(changed)::DECIMAL(28,2) AS changed_balance, sum(closing)::DECIMAL(28,2) AS closing_balance
FROM parts GROUP BY day, region
