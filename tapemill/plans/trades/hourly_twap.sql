WITH spans AS (
    SELECT symbol, price, event_time AS since, date_trunc('hour', event_time) AS own_hour,
           coalesce(lead(event_time) OVER (PARTITION BY symbol ORDER BY event_time, seq),
                    own_hour + INTERVAL 1 HOUR) AS until
    FROM (SELECT DISTINCT * FROM tick_data
          WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0)
), hours AS (
    SELECT symbol, own_hour AS hour_start, count(*) AS tick_count FROM spans GROUP BY ALL
), held AS (
    SELECT hours.*, price,
           epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(since, hour_start)) AS micros
    FROM hours JOIN spans USING (symbol)
    WHERE until > hour_start AND own_hour <= hour_start
)
SELECT symbol, hour_start, tick_count, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS twap
FROM held
GROUP BY ALL
