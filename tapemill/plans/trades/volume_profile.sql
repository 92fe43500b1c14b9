WITH trades AS (
    SELECT DISTINCT *, event_time::DATE AS trade_date
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), spanned AS (
    SELECT *, min(price) OVER days AS low, max(price) OVER days AS high,
           sum(volume) OVER days AS whole
    FROM trades
    WINDOW days AS (PARTITION BY symbol, trade_date)
)
SELECT symbol, trade_date,
       if(high = low, 0, least(floor((price - low) / (high - low) * 20), 19))::INTEGER AS price_bin,
       min(price) AS min_price, max(price) AS max_price, count(*) AS tick_count,
       sum(volume) AS volume, sum(volume) / max(whole) AS volume_share
FROM spanned
GROUP BY ALL
