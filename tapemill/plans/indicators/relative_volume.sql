WITH hours AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, sum(volume) AS volume
    FROM ohlcv_data
    WHERE isfinite(volume) AND volume >= 0
    GROUP BY ALL
)
SELECT hours.symbol, hours.hour_start, hours.volume, count(earlier.volume) AS baseline_days,
       avg(earlier.volume) AS baseline_volume,
       hours.volume / nullif(avg(earlier.volume), 0) AS volume_ratio
FROM hours
LEFT JOIN hours AS earlier ON hours.symbol = earlier.symbol
    AND hour(hours.hour_start) = hour(earlier.hour_start)
    AND earlier.hour_start::DATE BETWEEN hours.hour_start::DATE - 5 AND hours.hour_start::DATE - 1
GROUP BY 1, 2, 3
