-- Per raw action type: latest non-NULL event time and the number of events.
SELECT action_type, max(action_at) AS latest_at, count(*) AS events
FROM member_actions GROUP BY action_type
