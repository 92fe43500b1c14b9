WITH ticks AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price)
)
SELECT seq, symbol, event_time, price
FROM ticks
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, slot ORDER BY event_time, seq),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY event_time DESC, seq DESC),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY price, event_time, seq),
    row_number() OVER (PARTITION BY symbol, slot ORDER BY price DESC, event_time, seq)
)
