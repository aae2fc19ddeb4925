-- For every week holding a segment purchase event: that week's count as shown the Monday after.
WITH events AS (
  SELECT customer_id, date_trunc('week', action_at) AS w
  FROM member_actions
  WHERE action_type = 'purchase' AND action_at IS NOT NULL
    AND referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
), weeks AS (
  SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS week_start FROM events
), kept AS (
  SELECT e.w, count(*) AS n
  FROM events e JOIN members m ON e.customer_id = m.customer_id
  WHERE m.gender IN ('F', 'M') AND m.birth IS NOT NULL
  GROUP BY e.w
)
SELECT CAST(weeks.week_start AS TIMESTAMP) AS week_start, coalesce(kept.n, 0) AS orders
FROM weeks LEFT JOIN kept ON kept.w = weeks.week_start
ORDER BY 1
