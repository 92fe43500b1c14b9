WITH hours AS (
    SELECT partition_id, date_trunc('hour', appended_at) AS hour_start,
           list_sort(list(epoch_us(appended_at) // 1000 - epoch_ms(event_time))) AS ms
    FROM topic_trades
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT partition_id, hour_start, len(ms) AS trade_count,
       ms[(50 * len(ms) + 99) // 100] AS p50_ms, ms[(99 * len(ms) + 99) // 100] AS p99_ms,
       ms[-1] AS max_ms, len([x FOR x IN ms IF x > 60000]) AS late_count,
       len([x FOR x IN ms IF x < 0]) AS ahead_count
FROM hours
