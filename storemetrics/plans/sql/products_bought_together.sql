WITH baskets AS (
    SELECT DISTINCT customer_id, CAST(transaction_at AS DATE) AS day, product_id AS p
    FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
single AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets, any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.day = b.day AND a.p < b.p
JOIN single x ON x.p = a.p JOIN single y ON y.p = b.p
GROUP BY a.p, b.p
