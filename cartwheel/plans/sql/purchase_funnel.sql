-- Sessions with one event of each of the first k stages, in order.
WITH clean_events AS (
    SELECT DISTINCT event_id, session_id, CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS timestamp, event_type,
        COALESCE(product_id, 0) AS product_id
    FROM web_events
    WHERE event_type IS NOT NULL
),
timed AS (SELECT session_id, event_type, timestamp AS t FROM clean_events WHERE session_id IS NOT NULL AND timestamp IS NOT NULL),
s1 AS (SELECT session_id, MIN(t) AS t FROM timed WHERE event_type = 'page_view' GROUP BY 1),
s2 AS (SELECT session_id, MIN(e.t) AS t FROM timed e JOIN s1 USING (session_id) WHERE event_type = 'add_to_cart' AND e.t >= s1.t GROUP BY 1),
s3 AS (SELECT session_id, MIN(e.t) AS t FROM timed e JOIN s2 USING (session_id) WHERE event_type = 'checkout' AND e.t >= s2.t GROUP BY 1),
s4 AS (SELECT session_id, MIN(e.t) AS t FROM timed e JOIN s3 USING (session_id) WHERE event_type = 'purchase' AND e.t >= s3.t GROUP BY 1),
counts AS (
    SELECT 1 AS stage, 'page_view' AS event_type, COUNT(*) AS sessions FROM s1
    UNION ALL SELECT 2, 'add_to_cart', COUNT(*) FROM s2
    UNION ALL SELECT 3, 'checkout', COUNT(*) FROM s3
    UNION ALL SELECT 4, 'purchase', COUNT(*) FROM s4
)
SELECT stage, event_type, sessions, CAST(100 AS DOUBLE) * sessions / NULLIF(LAG(sessions) OVER (ORDER BY stage), 0) AS conversion_pct
FROM counts
