-- Distinct members per raw gender code.
SELECT gender, count(DISTINCT customer_id) AS customer_count FROM members GROUP BY gender
