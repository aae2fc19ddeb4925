-- This week's segment views, cart adds and purchase events per product category, the last two as a percentage of views.
WITH c AS (SELECT DISTINCT product_id, category FROM products),
e AS (
  SELECT c.category,
         CAST(count(*) FILTER (WHERE a.action_type = 'view') AS HUGEINT) AS views,
         CAST(count(*) FILTER (WHERE a.action_type = 'add_to_cart') AS HUGEINT) AS cart_adds,
         CAST(count(*) FILTER (WHERE a.action_type = 'purchase') AS HUGEINT) AS purchases
  FROM member_actions a
  JOIN members m ON a.customer_id = m.customer_id
  LEFT JOIN c ON a.product_id = c.product_id
  WHERE a.action_type IN ('view', 'add_to_cart', 'purchase')
    AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
    AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
    AND a.action_at < date_trunc('week', $AS_OF)
  GROUP BY c.category
)
SELECT category,
       CAST(views AS BIGINT) AS views,
       CAST(cart_adds AS BIGINT) AS cart_adds,
       CAST(purchases AS BIGINT) AS purchases,
       CAST(CASE WHEN views <> 0 THEN ((20000 * cart_adds + views) // (2 * views)) * 0.01 END AS DECIMAL(38,2))
         AS cart_add_percentage,
       CAST(CASE WHEN views <> 0 THEN ((20000 * purchases + views) // (2 * views)) * 0.01 END AS DECIMAL(38,2))
         AS purchase_percentage
FROM e
ORDER BY views DESC, category ASC NULLS LAST
