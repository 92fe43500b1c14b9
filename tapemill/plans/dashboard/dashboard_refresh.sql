WITH from_ticks AS (
    SELECT symbol, last(price ORDER BY event_time, seq) AS last_price, count(*) AS tick_count,
           max(price) FILTER (event_time > '2025-06-12 15:59:00+00')
               - min(price) FILTER (event_time > '2025-06-12 15:59:00+00') AS volatility
    FROM tick_data
    GROUP BY symbol
), from_bars AS (
    SELECT symbol, count(*) AS candle_count, count(*) FILTER (close >= open) AS up_candles
    FROM ohlcv_data
    GROUP BY symbol
)
SELECT symbol, last_price,
       CASE WHEN last_price >= 80 THEN 'red' WHEN last_price < 80 THEN 'green' END AS band,
       volatility, coalesce(tick_count, 0) AS tick_count, candle_count, up_candles
FROM from_bars LEFT JOIN from_ticks USING (symbol)
