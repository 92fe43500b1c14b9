SELECT seq, symbol, event_time, count(*) OVER last_minute AS window_ticks,
       max(price) OVER last_minute - min(price) OVER last_minute AS volatility
FROM (SELECT DISTINCT * FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price))
WINDOW last_minute AS (
    PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING
        AND CURRENT ROW)
