-- Promotions published in the last complete week.
SELECT * FROM promotions
WHERE published_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
  AND published_at < date_trunc('week', $AS_OF)
