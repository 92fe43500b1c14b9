WITH ticks AS (
    SELECT *, row_number() OVER (ORDER BY event_time, seq) AS place
    FROM tick_data WHERE isfinite(price)
)
SELECT request_id, count(place) AS tick_count,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, place) AS close, sum(volume) FILTER (isfinite(volume)) AS volume
FROM panel_requests AS request
LEFT JOIN ticks ON request.symbol = ticks.symbol
    AND event_time BETWEEN coalesce(range_from, '-infinity') AND coalesce(range_to, 'infinity')
GROUP BY request_id
