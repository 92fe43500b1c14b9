WITH days AS (
    SELECT timestamp::DATE AS trade_date, symbol, first(open ORDER BY timestamp) AS day_open,
           last(close ORDER BY timestamp) AS day_close, day_close / day_open - 1 AS day_return
    FROM ohlcv_data
    WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
    GROUP BY 1, 2
)
SELECT trade_date, if(day_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_date, day_return > 0 ORDER BY abs(day_return) DESC, symbol
       )::INTEGER AS mover_rank,
       symbol, day_open, day_close, day_return
FROM days
WHERE day_return != 0
QUALIFY mover_rank <= 10
