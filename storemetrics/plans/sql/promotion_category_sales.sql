WITH pairs AS (
    SELECT DISTINCT promotion_id, category, published_at
    FROM promotion_categories JOIN promotions USING (promotion_id)
    WHERE category IS NOT NULL AND published_at IS NOT NULL
),
sales AS (
    SELECT category, transaction_at AS t, total
    FROM purchases JOIN (SELECT DISTINCT product_id, category FROM products) USING (product_id)
),
span AS (SELECT min(transaction_at) AS a, max(transaction_at) AS z FROM purchases),
weeks AS (
    SELECT *, published_at - INTERVAL 7 DAY AS s, published_at + INTERVAL 7 DAY AS e,
        s >= a AND published_at <= z AS before_seen, published_at >= a AND e <= z AS after_seen
    FROM pairs, span
)
SELECT promotion_id, w.category, published_at,
    CASE WHEN before_seen THEN count(t) FILTER (t < published_at) END AS orders_before,
    CASE WHEN after_seen THEN count(t) FILTER (t >= published_at) END AS orders_after,
    CASE WHEN before_seen THEN sum(total) FILTER (t < published_at) END AS revenue_before,
    CASE WHEN after_seen THEN sum(total) FILTER (t >= published_at) END AS revenue_after
FROM weeks w LEFT JOIN sales ON sales.category = w.category AND t >= s AND t < e
GROUP BY promotion_id, w.category, published_at, before_seen, after_seen
