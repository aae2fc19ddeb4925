-- Rows breaking the metrics' assumptions, one count per check.
WITH attributions AS (
  SELECT (SELECT count(*) FROM member_actions a
          WHERE a.customer_id = p.customer_id AND a.product_id = p.product_id
            AND a.action_at = p.transaction_at) AS events
  FROM purchases p
)
SELECT 'members_repeated_id' AS "check",
       (SELECT count(*) - count(DISTINCT customer_id) FROM members) AS violations
UNION ALL SELECT 'members_null_birth', (SELECT count(*) FROM members WHERE birth IS NULL)
UNION ALL SELECT 'members_unmapped_gender',
       (SELECT count(*) FROM members WHERE gender IS NULL OR gender NOT IN ('F', 'M'))
UNION ALL SELECT 'purchases_repeated_row',
       (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))
UNION ALL SELECT 'purchases_unknown_member',
       (SELECT count(*) FROM purchases p
        WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.customer_id = p.customer_id))
UNION ALL SELECT 'purchases_unknown_product',
       (SELECT count(*) FROM purchases p
        WHERE NOT EXISTS (SELECT 1 FROM products r WHERE r.product_id = p.product_id))
UNION ALL SELECT 'purchases_unattributed', (SELECT count(*) FROM attributions WHERE events = 0)
UNION ALL SELECT 'purchases_multi_attributed', (SELECT count(*) FROM attributions WHERE events >= 2)
UNION ALL SELECT 'actions_unmapped_referrer',
       (SELECT count(*) FROM member_actions
        WHERE referrer IS NULL
           OR referrer NOT IN ('direct', 'email', 'paid_ads', 'referral', 'search_engine', 'social_media', 'unknown'))
UNION ALL SELECT 'actions_null_time', (SELECT count(*) FROM member_actions WHERE action_at IS NULL)
