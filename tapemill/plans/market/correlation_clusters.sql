WITH RECURSIVE moves AS (
    SELECT split_part(symbol, ':', 1) AS venue, symbol, timestamp, ln(close / open) AS r
    FROM ohlcv_data
    WHERE contains(symbol, ':') AND isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
), links AS (
    SELECT a.symbol, b.symbol AS partner
    FROM moves AS a JOIN moves AS b USING (venue, timestamp)
    WHERE a.symbol != b.symbol
    GROUP BY 1, 2
    HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND corr(a.r, b.r) >= 0.5
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM moves
    UNION
    SELECT reached.symbol, partner FROM reached JOIN links ON member = links.symbol
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS link_count
FROM reached
GROUP BY symbol
