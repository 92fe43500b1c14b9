WITH trades AS (
    SELECT *, date_trunc('minute', event_time) AS timestamp,
           row_number() OVER (ORDER BY appended_at, partition_id, record_offset, trade_index) AS n,
           max(event_time) OVER earlier_days - INTERVAL 1 MINUTE AS watermark_time
    FROM topic_trades
    WHERE event_time IS NOT NULL
    WINDOW earlier_days AS (
        ORDER BY appended_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), live AS (
    SELECT timestamp, symbol, first(price ORDER BY n) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY n) AS close, sum(volume) AS volume
    FROM trades
    WHERE watermark_time IS NULL OR timestamp + INTERVAL 1 MINUTE > watermark_time
    GROUP BY ALL
)
FROM live UNION ALL BY NAME FROM ohlcv_data ANTI JOIN live USING (timestamp, symbol)
