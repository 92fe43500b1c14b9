WITH symbols AS (
    SELECT symbol, count(DISTINCT connection_id) AS connections, count(seq) AS tick_count,
           max(event_time) AS last_time
    FROM (SELECT * FROM subscriptions UNION ALL BY NAME SELECT * FROM tick_data)
    WHERE symbol IS NOT NULL
    GROUP BY symbol
)
SELECT *, CASE WHEN connections = 0 THEN 'unsubscribed'
               WHEN tick_count = 0 THEN 'silent'
               WHEN last_time > '2025-06-12 15:59:00+00' THEN 'live'
               ELSE 'stale' END AS status
FROM symbols
