-- Sales rows in the reporting time's calendar year.
SELECT count(*) AS count FROM purchases
WHERE transaction_at >= date_trunc('year', $AS_OF)
  AND transaction_at < date_trunc('year', $AS_OF) + INTERVAL 1 YEAR
