SELECT symbol, date_trunc('hour', event_time) AS hour_start,
       if(event_time < '2025-06-11 00:00:00+00', 'archive', 'ticks') AS tier,
       count(*) AS tick_count,
       first(price ORDER BY event_time, seq) FILTER (isfinite(price)) AS open,
       max(price) FILTER (isfinite(price)) AS high, min(price) FILTER (isfinite(price)) AS low,
       last(price ORDER BY event_time, seq) FILTER (isfinite(price)) AS close, sum(volume) AS volume
FROM tick_data
GROUP BY ALL
