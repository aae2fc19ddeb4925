-- Attributed sales per category, this week beside last week, full join on the category.
WITH combos AS (
  SELECT pr.category, p.total, p.transaction_at
  FROM purchases p
  JOIN products pr ON p.product_id = pr.product_id
  JOIN members m ON p.customer_id = m.customer_id
  JOIN member_actions a ON a.customer_id = p.customer_id AND a.product_id = p.product_id
                       AND a.action_at = p.transaction_at
  WHERE m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
), tw AS (
  SELECT category, count(*) AS n, sum(total) AS s FROM combos
  WHERE transaction_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
    AND transaction_at < date_trunc('week', $AS_OF)
  GROUP BY category
), lw AS (
  SELECT category, count(*) AS n, sum(total) AS s FROM combos
  WHERE transaction_at >= date_trunc('week', $AS_OF) - INTERVAL 14 DAY
    AND transaction_at < date_trunc('week', $AS_OF) - INTERVAL 7 DAY
  GROUP BY category
)
SELECT coalesce(tw.category, lw.category) AS category,
       tw.n AS this_week_count, lw.n AS last_week_count,
       CAST(tw.s AS DECIMAL(28,2)) AS this_week_total, CAST(lw.s AS DECIMAL(28,2)) AS last_week_total
FROM tw FULL JOIN lw ON tw.category = lw.category
ORDER BY tw.category ASC NULLS LAST, lw.category ASC NULLS LAST
