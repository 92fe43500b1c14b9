WITH moves AS (
    SELECT symbol, timestamp, ln(close / open) AS y
    FROM ohlcv_data
    WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0
)
SELECT symbol, count(*) AS shared_minutes, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM moves JOIN (SELECT timestamp, y AS x FROM moves
      WHERE symbol = 'VELMARA:ZORUSD') USING (timestamp)
GROUP BY symbol
HAVING count(*) >= 20
