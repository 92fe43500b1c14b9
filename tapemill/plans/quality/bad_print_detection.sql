SELECT seq, symbol, event_time, price, median(price) OVER neighbors AS neighbor_median
FROM (SELECT DISTINCT * FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price))
WINDOW neighbors AS (
    PARTITION BY symbol ORDER BY event_time, seq
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER neighbors >= 4 AND abs(price - neighbor_median) > 0.1 * abs(neighbor_median)
