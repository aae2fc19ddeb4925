-- This week's segment events per raw action type, every known segment label.
SELECT a.action_type, count(*) AS customer_count
FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
WHERE m.gender IN ('F', 'M') AND m.birth IS NOT NULL
  AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
  AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
  AND a.action_at < date_trunc('week', $AS_OF)
GROUP BY a.action_type
ORDER BY customer_count DESC, a.action_type ASC NULLS LAST
