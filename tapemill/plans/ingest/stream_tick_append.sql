SELECT partition_id, record_offset, trade_index, symbol, price, event_time, volume
FROM topic_trades
WHERE event_time IS NOT NULL
