-- Per registration month: members, those whose 7, 30 and 90 days after signing up lie within the
-- sales history, and buyers within those days among them.
WITH m AS (
  SELECT DISTINCT customer_id, registered_at AS r FROM members WHERE registered_at IS NOT NULL
), h AS (
  SELECT min(transaction_at) AS lo, max(transaction_at) AS hi FROM purchases
), w AS (
  SELECT m.*, n, coalesce(r >= lo AND r + to_days(n) <= hi, false) AS seen,
         EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = m.customer_id
                 AND p.transaction_at >= r AND p.transaction_at < r + to_days(n)) AS bought
  FROM m, h, (VALUES (7), (30), (90)) AS v(n)
)
SELECT CAST(date_trunc('month', r) AS TIMESTAMP) AS registration_month,
       count(*) FILTER (WHERE n = 7) AS members,
       count(*) FILTER (WHERE n = 7 AND seen) AS observed_7_days,
       count(*) FILTER (WHERE n = 7 AND seen AND bought) AS bought_within_7_days,
       count(*) FILTER (WHERE n = 30 AND seen) AS observed_30_days,
       count(*) FILTER (WHERE n = 30 AND seen AND bought) AS bought_within_30_days,
       count(*) FILTER (WHERE n = 90 AND seen) AS observed_90_days,
       count(*) FILTER (WHERE n = 90 AND seen AND bought) AS bought_within_90_days
FROM w
GROUP BY 1
ORDER BY 1
