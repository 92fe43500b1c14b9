WITH bars AS (
    SELECT *
    FROM (SELECT * FROM ohlcv_data UNION ALL BY NAME SELECT * FROM bar_updates)
    WHERE timestamp IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY timestamp, symbol ORDER BY update_id DESC NULLS LAST) = 1
)
SELECT symbol, date_trunc('hour', timestamp) AS hour_start,
       first(open ORDER BY timestamp) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY timestamp) AS close, sum(volume) AS volume, count(*) AS bar_count
FROM bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
GROUP BY ALL
