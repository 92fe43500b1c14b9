SELECT symbol, timestamp, close, avg(close) OVER recent AS middle_band,
       avg(close) OVER recent + 2 * stddev_pop(close) OVER recent AS upper_band,
       avg(close) OVER recent - 2 * stddev_pop(close) OVER recent AS lower_band
FROM ohlcv_data
WHERE isfinite(close) AND close > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY timestamp ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
