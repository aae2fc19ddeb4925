WITH sales AS (SELECT row_number() OVER () AS sale, * FROM purchases),
channel AS (
    SELECT s.sale, CASE WHEN count(*) = count(e.referrer) AND count(DISTINCT e.referrer) = 1 THEN min(e.referrer) END AS code
    FROM sales s
    JOIN member_actions e ON e.action_type = 'purchase' AND e.customer_id = s.customer_id
        AND e.product_id = s.product_id AND e.action_at = s.transaction_at
    GROUP BY s.sale
)
SELECT CAST(date_trunc('month', transaction_at) AS TIMESTAMP) AS month,
    CASE code WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件' WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
        WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站' WHEN 'unknown' THEN '未知' END AS referrer,
    count(*) AS orders, sum(total) AS revenue
FROM sales LEFT JOIN channel USING (sale)
GROUP BY ALL
