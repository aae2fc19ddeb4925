-- Purchase events of every known segment label, last week and this week.
WITH kept AS (
  SELECT a.action_at
  FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
  WHERE a.action_type = 'purchase'
    AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
)
SELECT 'last week' AS period,
       count(*) FILTER (WHERE action_at >= date_trunc('week', $AS_OF) - INTERVAL 14 DAY
                          AND action_at < date_trunc('week', $AS_OF) - INTERVAL 7 DAY) AS count
FROM kept
UNION ALL
SELECT 'this week',
       count(*) FILTER (WHERE action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
                          AND action_at < date_trunc('week', $AS_OF))
FROM kept
ORDER BY period
