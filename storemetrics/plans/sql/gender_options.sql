-- Distinct gender labels, NULL kept.
SELECT DISTINCT CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender FROM members
