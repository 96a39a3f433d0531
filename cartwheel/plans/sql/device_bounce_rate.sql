-- Sessions and bounce rate per device.
WITH clean_events AS (
    SELECT DISTINCT event_id, session_id, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS timestamp, event_type,
        COALESCE(product_id, 0) AS product_id
    FROM web_events
    WHERE event_type IS NOT NULL
),
clean_sessions AS (
    SELECT DISTINCT session_id, device FROM web_sessions WHERE session_id IS NOT NULL
),
per_session AS (
    SELECT session_id, COUNT(event_id) AS event_count FROM clean_events WHERE session_id IS NOT NULL GROUP BY 1
),
attached AS (
    SELECT s.session_id, s.event_count, d.device FROM per_session s LEFT JOIN clean_sessions d ON s.session_id = d.session_id
)
SELECT device, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE event_count = 1) AS bounced,
    CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE event_count = 1) / CAST(COUNT(*) AS DOUBLE) AS bounce_rate
FROM attached GROUP BY device
