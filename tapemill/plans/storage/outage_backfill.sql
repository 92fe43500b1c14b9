WITH trades AS (
    FROM frame_trades WHERE event_time IS NOT NULL
), alike AS (
    SELECT symbol, price, event_time, volume, count(*) AS stored FROM tick_data GROUP BY ALL
), missing AS (
    SELECT trades.* FROM trades LEFT JOIN alike USING (symbol, price, event_time, volume)
    QUALIFY coalesce(stored, 0) < row_number() OVER (
        PARTITION BY symbol, price, event_time, volume ORDER BY record_offset, trade_index)
), ticks AS (
    SELECT *, date_trunc('minute', event_time) AS timestamp
    FROM (SELECT [0, seq] AS arrival, symbol, price, event_time, volume FROM tick_data
          UNION ALL
          SELECT [1, record_offset, trade_index], symbol, price, event_time, volume FROM missing)
), rebuilt AS (
    SELECT timestamp, symbol, first(price ORDER BY arrival) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY arrival) AS close, sum(volume) AS volume
    FROM ticks
    SEMI JOIN (SELECT symbol, date_trunc('minute', event_time) AS timestamp FROM trades)
        USING (symbol, timestamp)
    WHERE isfinite(price)
    GROUP BY ALL
), bars AS (
    FROM rebuilt UNION ALL BY NAME FROM ohlcv_data ANTI JOIN rebuilt USING (timestamp, symbol)
)
SELECT bars.*, coalesce(n, 0) AS tick_count
FROM bars
LEFT JOIN (SELECT timestamp, symbol, count(*) AS n FROM ticks GROUP BY ALL) USING (timestamp, symbol)
