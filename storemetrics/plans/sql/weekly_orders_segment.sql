-- Purchase events of women aged 30 and over from four channels, last week and this week.
WITH kept AS (
  SELECT a.action_at,
         year(CAST($AS_OF AS DATE)) - year(m.birth)
           - CASE WHEN month(m.birth) * 100 + day(m.birth)
                       > month(CAST($AS_OF AS DATE)) * 100 + day(CAST($AS_OF AS DATE))
                  THEN 1 ELSE 0 END AS age
  FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
  WHERE a.action_type = 'purchase'
    AND m.gender = 'F' AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'search_engine')
)
SELECT 'last week' AS period,
       count(*) FILTER (WHERE age >= 30
                          AND action_at >= date_trunc('week', $AS_OF) - INTERVAL 14 DAY
                          AND action_at < date_trunc('week', $AS_OF) - INTERVAL 7 DAY) AS count
FROM kept
UNION ALL
SELECT 'this week',
       count(*) FILTER (WHERE age >= 30
                          AND action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
                          AND action_at < date_trunc('week', $AS_OF))
FROM kept
ORDER BY period
