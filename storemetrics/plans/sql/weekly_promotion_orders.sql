-- Every week from the first to the last dated row: promotions, purchase events, sales, revenue.
WITH times AS (
  SELECT published_at AS t FROM promotions
  UNION ALL SELECT action_at FROM member_actions WHERE action_type = 'purchase'
  UNION ALL SELECT transaction_at FROM purchases
), weeks AS (
  SELECT unnest(generate_series(date_trunc('week', min(t)), date_trunc('week', max(t)), INTERVAL 7 DAY)) AS week_start
  FROM times
), pr AS (
  SELECT date_trunc('week', published_at) AS w, count(*) AS n FROM promotions
  WHERE published_at IS NOT NULL GROUP BY 1
), ev AS (
  SELECT date_trunc('week', action_at) AS w, count(*) AS n FROM member_actions
  WHERE action_type = 'purchase' AND action_at IS NOT NULL GROUP BY 1
), sa AS (
  SELECT date_trunc('week', transaction_at) AS w, count(*) AS n, sum(total) AS s FROM purchases GROUP BY 1
)
SELECT CAST(weeks.week_start AS TIMESTAMP) AS week_start,
       coalesce(pr.n, 0) AS promotions,
       coalesce(ev.n, 0) AS purchase_events,
       coalesce(sa.n, 0) AS orders,
       CAST(sa.s AS DECIMAL(28,2)) AS revenue
FROM weeks
LEFT JOIN pr ON pr.w = weeks.week_start
LEFT JOIN ev ON ev.w = weeks.week_start
LEFT JOIN sa ON sa.w = weeks.week_start
ORDER BY 1
