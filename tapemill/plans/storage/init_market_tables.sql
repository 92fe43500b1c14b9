WITH stored AS (
    SELECT 'tick_data' AS table_name, symbol, event_time AS row_time FROM tick_data
    UNION ALL
    SELECT 'ohlcv_data', symbol, timestamp FROM ohlcv_data
)
SELECT table_name, row_time::DATE AS trade_date, count(*) AS row_count,
       count(DISTINCT symbol) AS symbol_count, min(row_time) AS first_time,
       max(row_time) AS last_time
FROM stored
GROUP BY ALL
