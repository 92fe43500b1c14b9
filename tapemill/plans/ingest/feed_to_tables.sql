WITH trades AS (
    SELECT *, date_trunc('minute', event_time) AS timestamp,
           max(event_time) OVER earlier_days - INTERVAL 1 MINUTE AS watermark_time
    FROM frame_trades
    WHERE event_time IS NOT NULL
    WINDOW earlier_days AS (
        ORDER BY appended_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
), judged AS (
    SELECT *, watermark_time IS NULL OR timestamp + INTERVAL 1 MINUTE > watermark_time AS in_time
    FROM trades
)
SELECT symbol, event_time::DATE AS trade_date, count(*) AS tick_count, sum(volume) AS tick_volume,
       count(DISTINCT timestamp) FILTER (in_time) AS bar_count,
       sum(volume) FILTER (in_time) AS bar_volume,
       max(price) FILTER (in_time) AS high, min(price) FILTER (in_time) AS low
FROM judged
GROUP BY ALL
