WITH bought AS (SELECT DISTINCT customer_id, transaction_at::DATE AS day FROM purchases WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(day) AS first_day FROM bought GROUP BY ALL),
buyers AS (
    SELECT customer_id, first_day, min(day) FILTER (day > first_day) AS second_day
    FROM firsts JOIN bought USING (customer_id) GROUP BY ALL
),
times AS (
    SELECT second_day IS NOT NULL AS came_back,
        coalesce(second_day, (SELECT max(transaction_at)::DATE FROM purchases)) - first_day AS days
    FROM buyers
),
curve AS (
    SELECT days, (SELECT count(*) FROM times o WHERE o.days >= t.days) AS at_risk, count(*) AS returned
    FROM times t WHERE came_back GROUP BY days
)
SELECT days, at_risk, returned,
    1 - (SELECT product(1 - e.returned / e.at_risk) FROM curve e WHERE e.days <= c.days) AS share_returned
FROM curve c
ORDER BY days
