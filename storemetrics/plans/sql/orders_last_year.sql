-- Sales rows in the calendar year before.
SELECT count(*) AS count FROM purchases
WHERE transaction_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
  AND transaction_at < date_trunc('year', $AS_OF)
