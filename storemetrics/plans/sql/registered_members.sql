-- Distinct member ids.
SELECT count(DISTINCT customer_id) AS count FROM members
