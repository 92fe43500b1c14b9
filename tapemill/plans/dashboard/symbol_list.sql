SELECT symbol, row_number() OVER (ORDER BY symbol) AS sort_position
FROM (SELECT DISTINCT symbol FROM ohlcv_data)
