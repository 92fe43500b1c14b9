WITH bars AS (
    SELECT symbol, timestamp, close,
           max(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak
    FROM ohlcv_data
    WHERE isfinite(close) AND close > 0
), troughs AS (
    SELECT symbol, 1 - close / peak AS max_drawdown, timestamp AS trough, peak AS top
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY 1 - close / peak DESC, timestamp) = 1
)
SELECT symbol, max_drawdown,
       min(timestamp) FILTER (max_drawdown > 0 AND close = top) AS peak_time,
       min(trough) FILTER (max_drawdown > 0) AS trough_time,
       min(timestamp) FILTER (max_drawdown > 0 AND timestamp > trough AND close >= top)
           AS recovery_time
FROM troughs JOIN bars USING (symbol)
GROUP BY ALL
