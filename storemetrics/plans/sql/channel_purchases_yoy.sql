-- Purchase events per channel label this year and last year, full join on the label.
WITH labelled AS (
  SELECT referrer,
         CASE referrer WHEN 'direct' THEN '直接訪問' WHEN 'email' THEN '電子郵件'
                       WHEN 'paid_ads' THEN '廣告' WHEN 'referral' THEN '其他網站'
                       WHEN 'search_engine' THEN '搜尋引擎' WHEN 'social_media' THEN '社群網站'
                       WHEN 'unknown' THEN '未知' END AS label,
         action_at
  FROM member_actions WHERE action_type = 'purchase'
), ty AS (
  SELECT referrer, any_value(label) AS label, CAST(count(*) AS HUGEINT) AS n FROM labelled
  WHERE action_at >= date_trunc('year', $AS_OF)
    AND action_at < date_trunc('year', $AS_OF) + INTERVAL 1 YEAR
  GROUP BY referrer
), ly AS (
  SELECT referrer, any_value(label) AS label, CAST(count(*) AS HUGEINT) AS n FROM labelled
  WHERE action_at >= date_trunc('year', $AS_OF) - INTERVAL 1 YEAR
    AND action_at < date_trunc('year', $AS_OF)
  GROUP BY referrer
), tyt AS (SELECT sum(n) AS d FROM ty), lyt AS (SELECT sum(n) AS d FROM ly),
j AS (
  SELECT coalesce(ty.label, ly.label) AS referrer, ty.n AS tn, ly.n AS ln
  FROM ty FULL JOIN ly ON ty.label = ly.label
)
SELECT referrer,
       CAST(tn AS BIGINT) AS this_year_count,
       CAST(ln AS BIGINT) AS last_year_count,
       CAST(CASE WHEN tyt.d <> 0 THEN
         (CASE WHEN (tn < 0) <> (tyt.d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(tn) + abs(tyt.d)) // (2 * abs(tyt.d))) * 0.01 END AS DECIMAL(38,2)) AS this_year_percentage,
       CAST(CASE WHEN lyt.d <> 0 THEN
         (CASE WHEN (ln < 0) <> (lyt.d < 0) THEN -1 ELSE 1 END)
         * ((20000 * abs(ln) + abs(lyt.d)) // (2 * abs(lyt.d))) * 0.01 END AS DECIMAL(38,2)) AS last_year_percentage
FROM j, tyt, lyt
ORDER BY this_year_count DESC NULLS FIRST, referrer ASC NULLS LAST, last_year_count DESC NULLS FIRST
