-- This week's segment events per action type as a percentage of the view events.
WITH f AS (
  SELECT a.action_type, CAST(count(*) AS HUGEINT) AS n
  FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
  WHERE m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
    AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
    AND a.action_at < date_trunc('week', $AS_OF)
  GROUP BY a.action_type
), v AS (SELECT max(n) AS d FROM f WHERE action_type = 'view')
SELECT action_type, CAST(n AS BIGINT) AS customer_count,
       CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS conversion_percentage
FROM f, v
ORDER BY customer_count DESC, action_type ASC NULLS LAST
