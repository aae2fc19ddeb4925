WITH sales AS (SELECT row_number() OVER () AS sale, * FROM purchases),
touches AS (
    SELECT s.sale, e.action_at, e.referrer, max(e.action_at) OVER (PARTITION BY s.sale) AS touched_at
    FROM sales s JOIN member_actions e ON e.customer_id = s.customer_id
        AND e.action_at >= s.transaction_at - INTERVAL 7 DAY AND e.action_at < s.transaction_at
),
last_touch AS (
    SELECT sale, touched_at, CASE WHEN count(*) = count(referrer) AND count(DISTINCT referrer) = 1 THEN min(referrer) END AS code
    FROM touches WHERE action_at = touched_at GROUP BY ALL
)
SELECT customer_id, product_id, transaction_at, total, touched_at,
    CASE code WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件' WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
        WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站' WHEN 'unknown' THEN '未知' END AS referrer
FROM sales LEFT JOIN last_touch USING (sale)
