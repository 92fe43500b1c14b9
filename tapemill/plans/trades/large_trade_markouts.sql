WITH ticks AS (
    SELECT DISTINCT * FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
), instants AS (
    SELECT symbol, event_time, last(price ORDER BY seq) AS later_price FROM ticks GROUP BY ALL
), trades AS (
    SELECT *, unnest([10, 60, 300]) AS horizon_seconds
    FROM ticks
    WHERE isfinite(volume) AND price * volume >= 10000
)
SELECT seq, horizon_seconds, trades.symbol, price, later_price,
       10000 * (later_price - price) / price AS markout_bps
FROM trades ASOF JOIN instants
    ON trades.symbol = instants.symbol
    AND trades.event_time + to_seconds(horizon_seconds) >= instants.event_time
