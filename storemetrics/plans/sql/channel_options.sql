-- Distinct channel labels over events of every type, NULL kept.
SELECT DISTINCT
       CASE referrer WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                     WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                     WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                     WHEN 'unknown' THEN '未知' END AS referrer
FROM member_actions
