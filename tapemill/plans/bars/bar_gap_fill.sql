WITH bars AS (
    SELECT * FROM ohlcv_data WHERE isfinite(close) AND timestamp = date_trunc('minute', timestamp)
), grid AS (
    SELECT symbol,
           unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 MINUTE)) AS slot
    FROM bars
    GROUP BY symbol, timestamp::DATE
), carried AS (
    SELECT slot, bars.*, slot != bars.timestamp AS filled
    FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND slot >= bars.timestamp
)
SELECT slot AS timestamp, symbol, if(filled, close, open) AS open, if(filled, close, high) AS high,
       if(filled, close, low) AS low, close, if(filled, 0, volume) AS volume, filled
FROM carried
