-- Rows of each source table.
SELECT 'members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'member_actions', count(*) FROM member_actions
UNION ALL SELECT 'promotions', count(*) FROM promotions
