-- Share of all purchase events per raw channel code, shown by label.
WITH g AS (
  SELECT referrer AS code, CAST(count(*) AS HUGEINT) AS n
  FROM member_actions WHERE action_type = 'purchase' GROUP BY referrer
), t AS (SELECT sum(n) AS d FROM g)
SELECT CASE code WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                 WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                 WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                 WHEN 'unknown' THEN '未知' END AS referrer,
       CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS referrer_percentage
FROM g, t
