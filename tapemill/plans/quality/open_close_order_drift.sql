SELECT date_trunc('minute', event_time) AS timestamp, symbol,
       first(price ORDER BY seq) AS arrival_open, last(price ORDER BY seq) AS arrival_close,
       first(price ORDER BY event_time, seq) AS event_open,
       last(price ORDER BY event_time, seq) AS event_close
FROM tick_data
WHERE symbol IS NOT NULL AND isfinite(price)
GROUP BY 1, 2
HAVING arrival_open != event_open OR arrival_close != event_close
