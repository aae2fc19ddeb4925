-- This week's purchase events per gender label, age band and channel label.
WITH kept AS (
  SELECT m.gender, a.referrer,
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
)
SELECT CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender,
       CASE WHEN age < 20 THEN '0-19歲' WHEN age < 30 THEN '20-29歲'
            WHEN age < 40 THEN '30-39歲' WHEN age < 50 THEN '40-49歲'
            WHEN age < 60 THEN '50-59歲' ELSE '60歲以上' END AS age_group,
       CASE referrer WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                     WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                     WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                     WHEN 'unknown' THEN '未知' END AS referrer,
       count(*) AS count
FROM kept
GROUP BY 1, 2, 3
