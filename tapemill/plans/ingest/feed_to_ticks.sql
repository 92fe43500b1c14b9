SELECT record_offset AS frame_id, trade_index, symbol, price, event_time, volume
FROM frame_trades
WHERE event_time IS NOT NULL
