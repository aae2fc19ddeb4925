WITH events AS (
    SELECT DISTINCT customer_id, product_id, action_type, action_at, referrer
    FROM member_actions WHERE customer_id IS NOT NULL AND action_at IS NOT NULL
),
begun AS (
    SELECT *, coalesce(action_at - lag(action_at) OVER (PARTITION BY customer_id ORDER BY action_at) >= INTERVAL 30 MINUTE, true) AS begins
    FROM events
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY action_at RANGE UNBOUNDED PRECEDING) AS visit FROM begun
),
visits AS (
    SELECT customer_id, min(action_at) AS started_at, max(action_at) AS ended_at, count(*) AS actions,
        count(DISTINCT product_id) AS products, count(*) FILTER (action_type = 'purchase') AS purchases
    FROM numbered GROUP BY customer_id, visit
),
channel AS (
    SELECT customer_id, action_at AS started_at,
        CASE WHEN count(*) = count(referrer) AND count(DISTINCT referrer) = 1 THEN min(referrer) END AS code
    FROM events GROUP BY ALL
)
SELECT customer_id, started_at, ended_at, actions, products, purchases,
    CASE code WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件' WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
        WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站' WHEN 'unknown' THEN '未知' END AS referrer
FROM visits JOIN channel USING (customer_id, started_at)
