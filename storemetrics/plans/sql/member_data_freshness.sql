-- Latest registration, NULL first.
SELECT registered_at FROM members ORDER BY registered_at DESC NULLS FIRST LIMIT 1
