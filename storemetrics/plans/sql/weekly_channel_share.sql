-- Share of this week's purchase events per channel label, every known segment label.
WITH g AS (
  SELECT CASE a.referrer WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                         WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                         WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                         WHEN 'unknown' THEN '未知' END AS referrer,
         CAST(count(*) AS HUGEINT) AS n
  FROM member_actions a JOIN members m ON a.customer_id = m.customer_id
  WHERE a.action_type = 'purchase'
    AND m.gender IN ('F', 'M') AND m.birth IS NOT NULL
    AND a.referrer IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown')
    AND a.action_at >= date_trunc('week', $AS_OF) - INTERVAL 7 DAY
    AND a.action_at < date_trunc('week', $AS_OF)
  GROUP BY 1
), t AS (SELECT sum(n) AS d FROM g)
SELECT referrer,
       CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS percentage
FROM g, t
ORDER BY percentage DESC NULLS FIRST, referrer ASC NULLS LAST
