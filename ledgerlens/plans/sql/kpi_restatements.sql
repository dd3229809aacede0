-- A whole book and its metrics are built for every revision of every date.
, files AS (
    SELECT source_file, min(as_of_date) AS day, min({'at': delivered_at, 'id': delivery_id}) AS known
    FROM extract_files GROUP BY source_file
),
steps AS (
    SELECT d.day AS book_day, f.known, row_number() OVER (PARTITION BY d.day ORDER BY f.known) - 1 AS revision
    FROM (SELECT day, min(known) AS opened FROM files GROUP BY day) d
    JOIN files f ON f.day <= d.day AND f.known >= d.opened
),
step_book AS (
    SELECT p.book_day, p.revision, customer_profile_customer_id AS c, account_activity_account_id AS a,
        account_activity_balance AS balance, account_activity_deposits - account_activity_withdrawals AS flow
    FROM steps p JOIN (lines JOIN files USING (source_file)) s ON s.day <= p.book_day AND s.known <= p.known
    QUALIFY c IS NULL OR a IS NULL OR row_number() OVER (
        PARTITION BY p.book_day, p.revision, c, a ORDER BY s.day DESC, source_file DESC, line_no DESC) = 1
),
step_metrics AS (
    SELECT f.book_day, f.revision, f.balance, f.flow, CASE WHEN f.balance >= 0 THEN f.balance END AS held
    FROM step_book f JOIN step_book k ON f.c = k.c AND f.book_day = k.book_day AND f.revision = k.revision
    JOIN step_book p ON f.a = p.a AND f.book_day = p.book_day AND f.revision = p.revision
),
placed AS (
    SELECT *, count(held) OVER g AS n,
        row_number() OVER (PARTITION BY book_day, revision ORDER BY held NULLS LAST) AS i
    FROM step_metrics WINDOW g AS (PARTITION BY book_day, revision)
)
SELECT s.book_day AS as_of_date, s.revision, any_value(s.known.id) AS delivery_id, any_value(s.known.at) AS known_from,
    count(i) AS accounts, sum(balance) AS total_balance, sum(flow) AS total_net_flow,
    sum(held) FILTER (i > n - ceil(n::DECIMAL(18,0) * 0.10))::DOUBLE / nullif(sum(held), 0)::DOUBLE AS top_10_share,
    2 * sum(i * held::DOUBLE) / (any_value(n) * nullif(sum(held), 0)::DOUBLE) - (any_value(n) + 1) / any_value(n) AS gini
FROM steps s LEFT JOIN placed m ON s.book_day = m.book_day AND s.revision = m.revision
GROUP BY s.book_day, s.revision
