-- Share of all sales rows per category; unknown products under NULL.
WITH pairs AS (
  SELECT pr.category FROM purchases p LEFT JOIN products pr ON p.product_id = pr.product_id
), g AS (SELECT category, CAST(count(*) AS HUGEINT) AS n FROM pairs GROUP BY category),
t AS (SELECT sum(n) AS d FROM g)
SELECT category,
       CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS category_percentage
FROM g, t
ORDER BY category_percentage DESC NULLS FIRST, category ASC NULLS LAST
