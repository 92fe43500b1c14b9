SELECT request_id, seq AS tick_seq, event_time AS tick_time, price,
       (epoch_us(event_time) - epoch_us(requested_at)) // 1000 AS wait_ms
FROM panel_requests AS request
LEFT JOIN (SELECT * FROM tick_data WHERE price IS NOT NULL) AS tick ON request.symbol = tick.symbol
    AND event_time > requested_at AND event_time <= requested_at + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY event_time, seq) = 1
