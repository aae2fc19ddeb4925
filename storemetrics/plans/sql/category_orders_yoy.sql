-- Sales rows per known category this year and last year, full join on the category.
WITH ty AS (
  SELECT pr.category, CAST(count(*) AS HUGEINT) AS n
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id
  WHERE p.transaction_at >= date_trunc('year', $AS_OF)
    AND p.transaction_at < date_trunc('year', $AS_OF) + INTERVAL 1 YEAR
  GROUP BY pr.category
), ly AS (
  SELECT pr.category, CAST(count(*) AS HUGEINT) AS n
  FROM purchases p JOIN products pr ON p.product_id = pr.product_id
  WHERE p.transaction_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
    AND p.transaction_at < date_trunc('year', $AS_OF)
  GROUP BY pr.category
), tyt AS (SELECT sum(n) AS d FROM ty), lyt AS (SELECT sum(n) AS d FROM ly),
j AS (
  SELECT coalesce(ty.category, ly.category) AS category, ty.n AS tn, ly.n AS ln
  FROM ty FULL JOIN ly ON ty.category = ly.category
)
SELECT category,
       CAST(tn AS BIGINT) AS this_year_count,
       CAST(ln AS BIGINT) AS last_year_count,
       CAST(CASE WHEN tyt.d <> 0 THEN
         (CASE WHEN (tn < 0) <> (tyt.d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(tn) + abs(tyt.d)) // (2 * abs(tyt.d))) * 0.01 END AS DECIMAL(38,2)) AS this_year_percentage,
       CAST(CASE WHEN lyt.d <> 0 THEN
         (CASE WHEN (ln < 0) <> (lyt.d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(ln) + abs(lyt.d)) // (2 * abs(lyt.d))) * 0.01 END AS DECIMAL(38,2)) AS last_year_percentage
FROM j, tyt, lyt
ORDER BY this_year_count DESC NULLS FIRST, category ASC NULLS LAST, last_year_count DESC NULLS FIRST
