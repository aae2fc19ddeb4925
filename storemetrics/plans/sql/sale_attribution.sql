-- Every sale paired with each event of the same member, product and instant.
SELECT p.customer_id, p.product_id, p.transaction_at, p.total, a.action_type, a.referrer,
       CASE a.referrer WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                       WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                       WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                       WHEN 'unknown' THEN '未知' END AS channel
FROM purchases p
JOIN member_actions a ON a.customer_id = p.customer_id AND a.product_id = p.product_id
                     AND a.action_at = p.transaction_at
