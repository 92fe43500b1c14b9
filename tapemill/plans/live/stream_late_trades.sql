SELECT partition_id, record_offset, trade_index, symbol, price, event_time, volume,
       max(event_time) OVER earlier_days - INTERVAL 1 MINUTE AS watermark_time
FROM topic_trades
WHERE event_time IS NOT NULL
WINDOW earlier_days AS (
    ORDER BY appended_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark_time
