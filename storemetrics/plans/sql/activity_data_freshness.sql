-- Latest view event, NULL first.
SELECT action_at FROM member_actions WHERE action_type = 'view'
ORDER BY action_at DESC NULLS FIRST LIMIT 1
