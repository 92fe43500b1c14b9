WITH trades AS (
    SELECT DISTINCT *
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)
SELECT seq, symbol, event_time, sum(volume) OVER so_far AS running_volume,
       sum(price * volume) OVER so_far / sum(volume) OVER so_far AS vwap
FROM trades
WINDOW so_far AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time, seq)
