WITH rebuilt AS (
    SELECT date_trunc('minute', event_time) AS timestamp, symbol,
           first(price ORDER BY event_time, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY event_time, seq) AS close, sum(volume) AS volume
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT *, 'inserted' AS origin FROM rebuilt ANTI JOIN ohlcv_data USING (timestamp, symbol)
UNION ALL BY NAME
SELECT *, 'replaced' AS origin FROM rebuilt SEMI JOIN ohlcv_data USING (timestamp, symbol)
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM ohlcv_data ANTI JOIN rebuilt USING (timestamp, symbol)
