-- The book is built anew after every delivery and compared with the one before.
, first_deliveries AS (
    SELECT source_file, arg_min(delivery_id, (delivered_at, delivery_id)) AS delivery_id, min(as_of_date) AS day,
        row_number() OVER (ORDER BY min((delivered_at, delivery_id))) AS place
    FROM extract_files GROUP BY source_file
),
built AS (
    SELECT p.place AS after, l.source_file, l.line_no, customer_profile_customer_id AS c, account_activity_account_id AS a, f.delivery_id
    FROM first_deliveries p JOIN (lines l JOIN first_deliveries f ON l.source_file = f.source_file) ON f.place <= p.place
    QUALIFY c IS NULL OR a IS NULL OR row_number() OVER (
        PARTITION BY p.place, c, a ORDER BY f.day DESC, l.source_file DESC, l.line_no DESC) = 1
)
SELECT n.delivery_id, n.source_file, n.line_no, n.c AS customer_id, n.a AS account_id,
    CASE WHEN o.line_no IS NULL THEN 'new' ELSE 'replaced' END AS change, o.source_file AS old_source_file, o.line_no AS old_line_no
FROM built n LEFT JOIN built o ON o.after = n.after - 1 AND o.c = n.c AND o.a = n.a
WHERE NOT EXISTS (SELECT 1 FROM built b WHERE b.after = n.after - 1 AND b.source_file = n.source_file AND b.line_no = n.line_no)
