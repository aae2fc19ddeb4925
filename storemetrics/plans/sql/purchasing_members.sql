-- Distinct buyers in the sales, members table not consulted.
SELECT count(DISTINCT customer_id) AS count FROM purchases
