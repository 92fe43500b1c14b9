SELECT seq, symbol, price, event_time, volume
FROM tick_data
WHERE event_time BETWEEN '2025-06-12 14:42:00+00' AND '2025-06-12 15:56:00+00'
