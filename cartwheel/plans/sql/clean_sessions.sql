-- Cleaned sessions: rows with an id, distinct rows.
WITH clean_sessions AS (
    SELECT DISTINCT session_id, device FROM web_sessions WHERE session_id IS NOT NULL
)
SELECT * FROM clean_sessions
