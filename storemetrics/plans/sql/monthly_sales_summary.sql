-- Per calendar month: sales rows, revenue, distinct buyers, revenue per row.
SELECT CAST(date_trunc('month', transaction_at) AS TIMESTAMP) AS month,
       count(*) AS orders,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT customer_id) AS buyers,
       CAST(sum(total) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_order_value
FROM purchases
GROUP BY 1
ORDER BY 1
