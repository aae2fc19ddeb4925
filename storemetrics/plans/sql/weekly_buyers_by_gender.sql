-- Distinct buyers of this week per gender code, every known segment label.
SELECT m.gender, count(DISTINCT a.customer_id) AS customer_count
FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
WHERE a.action_type = 'purchase'
  AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
  AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
  AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
  AND a.action_at < date_trunc('week', $AS_OF)
GROUP BY m.gender
