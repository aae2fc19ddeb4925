-- Share of this week's buyers per age band, every known segment label.
WITH kept AS (
  SELECT a.customer_id,
         year(CAST($AS_OF AS DATE)) - year(m.birth)
           - CASE WHEN month(m.birth) * 100 + day(m.birth)
                       > month(CAST($AS_OF AS DATE)) * 100 + day(CAST($AS_OF AS DATE))
                  THEN 1 ELSE 0 END AS age
  FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
  WHERE a.action_type = 'purchase'
    AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
    AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
    AND a.action_at < date_trunc('week', $AS_OF)
), g AS (
  SELECT CASE WHEN age < 20 THEN '0-19歲' WHEN age < 30 THEN '20-29歲'
              WHEN age < 40 THEN '30-39歲' WHEN age < 50 THEN '40-49歲'
              WHEN age < 60 THEN '50-59歲' ELSE '60歲以上' END AS age_group,
         CAST(count(DISTINCT customer_id) AS HUGEINT) AS n
  FROM kept GROUP BY 1
), t AS (SELECT sum(n) AS d FROM g)
SELECT CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS percentage,
       age_group
FROM g, t
ORDER BY age_group
