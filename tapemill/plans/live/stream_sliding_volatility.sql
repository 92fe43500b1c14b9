SELECT symbol, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(back) AS window_start,
       count(*) AS tick_count, max(price) - min(price) AS volatility
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM tick_data)
WHERE symbol IS NOT NULL AND isfinite(price)
GROUP BY ALL
