WITH moves AS (
    SELECT *, if(isfinite(volume) AND volume > 0, volume, 0) AS size,
           nullif(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY event_time, seq)), 0)
               AS step
    FROM (SELECT DISTINCT * FROM tick_data
          WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0)
), sided AS (
    SELECT *,
           last_value(step IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY event_time, seq) AS side
    FROM moves
)
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start,
       count(*) FILTER (side = 1) AS buy_ticks, count(*) FILTER (side = -1) AS sell_ticks,
       count(*) FILTER (side IS NULL) AS unsided_ticks,
       sum(if(side = 1, size, 0)) AS buy_volume, sum(if(side = -1, size, 0)) AS sell_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM sided
GROUP BY 1, 2
