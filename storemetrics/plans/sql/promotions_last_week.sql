-- Promotions published in the complete week before last.
SELECT * FROM promotions
WHERE published_at >= date_trunc('week', $AS_OF) - INTERVAL 14 DAY
  AND published_at < date_trunc('week', $AS_OF) - INTERVAL 7 DAY
