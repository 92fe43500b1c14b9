WITH ticks AS (
    SELECT symbol, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS minute_end,
           max(event_time)
               OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM (SELECT DISTINCT * FROM tick_data)
), delays AS (
    SELECT unnest([0, 10, 60, 300, 3600]) AS delay_seconds
)
SELECT delay_seconds, (SELECT count(*) FROM ticks) AS tick_count, count(minute_end) AS lost_ticks,
       count(DISTINCT (symbol, minute_end)) FILTER (minute_end IS NOT NULL) AS affected_bars
FROM delays LEFT JOIN ticks
    ON epoch_us(front) - epoch_us(minute_end) >= delay_seconds::BIGINT * 1000000
GROUP BY delay_seconds
