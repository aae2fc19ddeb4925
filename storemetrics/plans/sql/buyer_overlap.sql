WITH buyers AS (
    SELECT DISTINCT category, customer_id
    FROM purchases JOIN products USING (product_id)
    WHERE category IS NOT NULL AND customer_id IS NOT NULL
        AND transaction_at >= DATE '2025-01-01' AND transaction_at < DATE '2025-11-01'
),
sizes AS (SELECT category, count(*) AS n FROM buyers GROUP BY ALL)
SELECT a.category AS category_a, b.category AS category_b, a.n AS buyers_a, b.n AS buyers_b,
    (SELECT count(*) FROM buyers x JOIN buyers y USING (customer_id) WHERE x.category = a.category AND y.category = b.category) AS buyers_both
FROM sizes a JOIN sizes b ON a.category < b.category
