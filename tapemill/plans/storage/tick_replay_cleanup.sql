SELECT DISTINCT seq, symbol, price, event_time, volume, count(*) OVER (PARTITION BY seq) AS copies
FROM tick_data
