SELECT timestamp, symbol, open, high, low, close, volume,
       CASE WHEN close >= open THEN 'up' WHEN close < open THEN 'down' END AS direction
FROM ohlcv_data
WHERE symbol = 'VELMARA:ZORUSD'
