WITH instants AS (
    SELECT symbol, event_time, last(price ORDER BY seq) AS price FROM tick_data GROUP BY ALL
), ranges AS (
    SELECT request_id, max(price) - min(price) AS volatility
    FROM panel_requests JOIN tick_data USING (symbol)
    WHERE event_time <= requested_at AND event_time > requested_at - INTERVAL 1 MINUTE
    GROUP BY request_id
)
SELECT request_id, event_time AS last_time, price AS last_price, volatility
FROM panel_requests AS request
ASOF LEFT JOIN instants ON request.symbol = instants.symbol AND requested_at >= event_time
LEFT JOIN ranges USING (request_id)
