WITH rebuilt AS (
    SELECT date_trunc('minute', event_time) AS timestamp, symbol,
           first(price ORDER BY event_time, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY event_time, seq) AS close, sum(volume) AS volume
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price)
    GROUP BY ALL
), stored AS (
    SELECT * FROM ohlcv_data WHERE timestamp::DATE IN (SELECT timestamp::DATE FROM rebuilt)
)
SELECT timestamp, symbol,
       CASE WHEN s.symbol IS NULL THEN 'missing'
            WHEN r.symbol IS NULL THEN 'orphan'
            WHEN s.open = r.open AND s.high = r.high AND s.low = r.low AND s.close = r.close
                AND (s.volume IS NOT DISTINCT FROM r.volume OR isfinite(s.volume)
                     AND abs(s.volume - r.volume) <= 1e-9 * greatest(1, abs(s.volume))) THEN 'equal'
            ELSE 'differs' END AS status,
       s.volume AS stored_volume, r.volume AS tick_volume
FROM stored AS s FULL JOIN rebuilt AS r USING (timestamp, symbol)
