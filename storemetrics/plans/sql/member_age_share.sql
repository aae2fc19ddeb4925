-- Share of distinct members per age band at the reporting date.
WITH aged AS (
  SELECT customer_id,
         year(CAST($AS_OF AS DATE)) - year(birth)
           - CASE WHEN month(birth) * 100 + day(birth)
                       > month(CAST($AS_OF AS DATE)) * 100 + day(CAST($AS_OF AS DATE))
                  THEN 1 ELSE 0 END AS age
  FROM members
), banded AS (
  SELECT customer_id,
         CASE WHEN age < 20 THEN '0-19歲' WHEN age < 30 THEN '20-29歲'
              WHEN age < 40 THEN '30-39歲' WHEN age < 50 THEN '40-49歲'
              WHEN age < 60 THEN '50-59歲' ELSE '60歲以上' END AS age_group
  FROM aged
), g AS (
  SELECT age_group, CAST(count(DISTINCT customer_id) AS HUGEINT) AS n FROM banded GROUP BY age_group
), t AS (SELECT sum(n) AS d FROM g)
SELECT CAST(CASE WHEN d <> 0 THEN
         (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) * 0.01 END AS DECIMAL(38,2)) AS customer_percentage,
       age_group
FROM g, t
