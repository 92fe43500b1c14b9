WITH closes AS (
    SELECT symbol, last(close ORDER BY timestamp) AS reference_close
    FROM ohlcv_data
    WHERE isfinite(close) AND close > 0
    GROUP BY symbol
)
SELECT symbol, event_time::DATE AS trade_date, if(price > reference_close, 'up', 'down') AS side,
       reference_close, min(event_time) AS first_time,
       arg_max(price, abs(price - reference_close)) AS extreme_price, count(*) AS trade_count
FROM topic_trades JOIN closes USING (symbol)
WHERE event_time IS NOT NULL AND isfinite(price) AND price > 0
    AND (price / reference_close >= 1.05 OR price / reference_close <= 0.95)
GROUP BY ALL
