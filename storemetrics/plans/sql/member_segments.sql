-- One row per distinct members row: gender label, age, band, segment eligibility.
WITH rows AS (SELECT DISTINCT * FROM members), aged AS (
  SELECT customer_id, gender, birth,
         CAST(CASE WHEN birth > $AS_OF THEN -date_sub('year', $AS_OF, CAST(birth AS TIMESTAMP)) ELSE year(CAST($AS_OF AS DATE)) - year(birth)
           - CASE WHEN month(birth) * 100 + day(birth)
                       > month(CAST($AS_OF AS DATE)) * 100 + day(CAST($AS_OF AS DATE))
                  THEN 1 ELSE 0 END END AS INTEGER) AS age
  FROM rows
)
SELECT customer_id,
       CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender_label,
       age,
       CASE WHEN age < 20 THEN '0-19歲' WHEN age < 30 THEN '20-29歲'
            WHEN age < 40 THEN '30-39歲' WHEN age < 50 THEN '40-49歲'
            WHEN age < 60 THEN '50-59歲' ELSE '60歲以上' END AS age_group,
       (gender IN ('F', 'M') AND birth IS NOT NULL) IS TRUE AS segment_eligible
FROM aged
