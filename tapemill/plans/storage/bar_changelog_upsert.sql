SELECT timestamp, symbol, open, high, low, close, volume
FROM (SELECT * FROM ohlcv_data UNION ALL BY NAME SELECT * FROM bar_updates)
WHERE timestamp IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY timestamp, symbol ORDER BY update_id DESC NULLS LAST) = 1
