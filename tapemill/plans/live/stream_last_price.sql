SELECT symbol, max(event_time) AS event_time,
       last(price ORDER BY event_time, appended_at, partition_id, record_offset, trade_index)
           AS price,
       max(price) AS high, min(price) AS low, count(*) AS trade_count
FROM topic_trades
WHERE event_time IS NOT NULL
GROUP BY symbol
