-- Distinct age bands at the reporting date, ascending.
WITH aged AS (
  SELECT year(CAST($AS_OF AS DATE)) - year(birth)
           - CASE WHEN month(birth) * 100 + day(birth)
                       > month(CAST($AS_OF AS DATE)) * 100 + day(CAST($AS_OF AS DATE))
                  THEN 1 ELSE 0 END AS age
  FROM members
)
SELECT DISTINCT
       CASE WHEN age < 20 THEN '0-19歲' WHEN age < 30 THEN '20-29歲'
            WHEN age < 40 THEN '30-39歲' WHEN age < 50 THEN '40-49歲'
            WHEN age < 60 THEN '50-59歲' ELSE '60歲以上' END AS age_group
FROM aged
ORDER BY age_group
