WITH signals AS (
    SELECT symbol, timestamp, close,
           CASE WHEN close > max(close) OVER (bars ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
               THEN 'entry'
                WHEN close < min(close) OVER (bars ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
                    THEN 'exit'
           END AS signal
    FROM ohlcv_data
    WHERE isfinite(close) AND close > 0
    WINDOW bars AS (PARTITION BY symbol ORDER BY timestamp)
    QUALIFY row_number() OVER bars > 20 AND signal IS NOT NULL
), turns AS (
    SELECT * FROM signals
    QUALIFY signal != lag(signal, 1, 'exit') OVER (PARTITION BY symbol ORDER BY timestamp)
)
SELECT symbol, timestamp AS entry_time, close AS entry_price,
       lead(timestamp) OVER bars AS exit_time,
       lead(close) OVER bars AS exit_price, lead(close) OVER bars / close - 1 AS trade_return
FROM turns
WINDOW bars AS (PARTITION BY symbol ORDER BY timestamp)
QUALIFY signal = 'entry'
