WITH trades AS (
    SELECT DISTINCT *, floor(price * volume)::BIGINT AS worth
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), numbered AS (
    SELECT *,
           (sum(worth) OVER (PARTITION BY symbol ORDER BY event_time, seq) - worth) // 50000 AS bar
    FROM trades
)
SELECT symbol, bar::BIGINT AS bar_number, min(event_time) AS start_time,
       max(event_time) AS end_time,
       first(price ORDER BY event_time, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, seq) AS close, sum(volume) AS volume,
       sum(worth)::BIGINT AS turnover, count(*) AS tick_count
FROM numbered
GROUP BY ALL
