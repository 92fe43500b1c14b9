WITH widened AS (
    SELECT unnest([5, 60, 1440]) AS width_minutes, timestamp AS bar_time, * EXCLUDE (timestamp)
    FROM ohlcv_data
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND isfinite(volume)
)
SELECT width_minutes, time_bucket(to_minutes(width_minutes), bar_time) AS timestamp, symbol,
       first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM widened
GROUP BY ALL
