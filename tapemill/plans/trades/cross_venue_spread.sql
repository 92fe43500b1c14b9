WITH quotes AS (
    SELECT split_part(symbol, ':', 1) AS venue,
           substr(symbol, strpos(symbol, ':') + 1) AS instrument,
           date_trunc('minute', event_time) AS timestamp,
           last(price ORDER BY event_time, seq) AS price
    FROM tick_data
    WHERE contains(symbol, ':') AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT instrument, timestamp, count(*) AS venue_count,
       first(venue ORDER BY price, venue) AS low_venue, min(price) AS low_price,
       first(venue ORDER BY price DESC, venue) AS high_venue, max(price) AS high_price,
       10000 * (high_price - low_price) / low_price AS spread_bps
FROM quotes
GROUP BY instrument, timestamp
HAVING venue_count >= 2
