WITH moves AS (
    SELECT split_part(symbol, ':', 1) AS venue, symbol, timestamp, ln(close / open) AS r
    FROM ohlcv_data
    WHERE contains(symbol, ':') AND isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
)
SELECT venue, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_minutes,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM moves AS a JOIN moves AS b USING (venue, timestamp)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 20
