SELECT date_trunc('hour', event_time) AS timestamp, symbol,
       first(price ORDER BY event_time, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, seq) AS close, sum(volume) AS volume, count(*) AS tick_count
FROM tick_data
WHERE symbol IS NOT NULL AND isfinite(price)
GROUP BY ALL
