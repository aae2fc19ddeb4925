-- Distinct non-NULL buyers per calendar month over the whole history.
SELECT CAST(date_trunc('month', transaction_at) AS TIMESTAMP) AS month,
       count(DISTINCT customer_id) AS customer_count
FROM purchases
GROUP BY 1
ORDER BY 1
