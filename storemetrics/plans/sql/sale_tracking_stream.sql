SELECT customer_id, product_id, transaction_at, total
FROM purchases p
WHERE transaction_at + INTERVAL 1 HOUR < (SELECT max(action_at) FROM member_actions)
    AND NOT EXISTS (
        SELECT 1 FROM member_actions e
        WHERE e.action_type = 'purchase' AND e.customer_id = p.customer_id AND e.product_id = p.product_id
            AND e.action_at BETWEEN p.transaction_at AND p.transaction_at + INTERVAL 1 HOUR
    )
