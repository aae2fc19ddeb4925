WITH sales AS (
    SELECT date_trunc('month', transaction_at)::TIMESTAMP AS month, c.category,
        CASE m.gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender, p.customer_id, p.total
    FROM purchases p
    LEFT JOIN (SELECT DISTINCT product_id, category FROM products) c USING (product_id)
    LEFT JOIN (SELECT DISTINCT customer_id, gender FROM members) m ON m.customer_id = p.customer_id
)
SELECT month, category, gender, grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
    grouping(gender) = 1 AS all_genders, count(*) AS orders, sum(total) AS revenue, count(DISTINCT customer_id) AS buyers
FROM sales
GROUP BY CUBE (month, category, gender)
