WITH paused AS (
    SELECT *, event_time - INTERVAL 5 MINUTE
                  > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS starts
    FROM tick_data
    WHERE symbol IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY event_time) AS spell
    FROM paused
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS tick_count,
       sum(volume) AS volume
FROM numbered
GROUP BY symbol, spell
