WITH e AS (
    SELECT DISTINCT visit_id AS v, product_id AS p, action_at AS t, action_type AS a FROM visit_events
    WHERE visit_id IS NOT NULL AND product_id IS NOT NULL AND action_at IS NOT NULL
),
carted AS (
    SELECT c.v, c.p, c.t FROM e c WHERE c.a = 'add_to_cart'
        AND EXISTS (SELECT 1 FROM e x WHERE x.v = c.v AND x.p = c.p AND x.a = 'view' AND x.t <= c.t)
),
bought AS (SELECT DISTINCT b.v FROM e b JOIN carted c ON b.v = c.v AND b.p = c.p AND b.a = 'purchase' AND b.t >= c.t),
visit AS (
    SELECT v, min(t) AS started, bool_or(coalesce(a = 'view', false)) AS viewed,
        v IN (SELECT v FROM carted) AS carted, v IN (SELECT v FROM bought) AS purchased
    FROM e GROUP BY v
)
SELECT CAST(date_trunc('week', started) AS TIMESTAMP) AS week_start, count(*) AS visits, count_if(viewed) AS viewed,
    count_if(carted) AS carted, count_if(purchased) AS purchased,
    CASE WHEN count_if(viewed) > 0 THEN CAST((20000 * count_if(purchased) + count_if(viewed)) // (2 * count_if(viewed)) AS DECIMAL(38,2)) / 100 END
        AS purchase_percentage
FROM visit GROUP BY 1
