-- Per calendar month: distinct buyers, those buying for the first time, and those who bought in an earlier month.
WITH pairs AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_at) AS month
  FROM purchases
  WHERE customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, min(month) AS first_month FROM pairs GROUP BY customer_id
)
SELECT CAST(p.month AS TIMESTAMP) AS month,
       count(*) AS buyers,
       count(*) FILTER (WHERE p.month = f.first_month) AS first_time_buyers,
       count(*) FILTER (WHERE p.month > f.first_month) AS repeat_buyers
FROM pairs p JOIN firsts f ON p.customer_id = f.customer_id
GROUP BY p.month
ORDER BY p.month
