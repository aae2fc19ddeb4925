-- Per event week and raw action type: events of every known segment label.
SELECT CAST(date_trunc('week', a.action_at) AS TIMESTAMP) AS week_start, a.action_type,
       count(*) AS customer_count
FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
WHERE a.action_at IS NOT NULL
  AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
  AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
GROUP BY 1, 2
