-- Revenue per sales row last year; NULL totals count in the divisor.
SELECT CAST(sum(total) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_order_value FROM purchases
WHERE transaction_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
  AND transaction_at < date_trunc('year', $AS_OF)
