-- Distinct buyers per sale month from 1 January of last year on.
SELECT CAST(date_trunc('month', transaction_at) AS TIMESTAMP) AS month,
       count(DISTINCT customer_id) AS customer_count
FROM purchases
WHERE transaction_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
GROUP BY 1
ORDER BY 1
