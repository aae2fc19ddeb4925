-- Revenue per sales row per month number: last year's months, this year's beside them.
WITH ly AS (
  SELECT month(transaction_at) AS m,
         CAST(sum(total) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS v
  FROM purchases
  WHERE transaction_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
    AND transaction_at < date_trunc('year', $AS_OF)
  GROUP BY 1
), ty AS (
  SELECT month(transaction_at) AS m,
         CAST(sum(total) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS v
  FROM purchases
  WHERE transaction_at >= date_trunc('year', $AS_OF)
    AND transaction_at < date_trunc('year', $AS_OF) + INTERVAL 1 YEAR
  GROUP BY 1
)
SELECT CAST(ly.m AS INTEGER) AS month, ty.v AS this_year_avg_value, ly.v AS last_year_avg_value
FROM ly LEFT JOIN ty ON ly.m = ty.m
ORDER BY month
