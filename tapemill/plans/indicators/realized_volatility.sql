WITH bars AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, timestamp::DATE ORDER BY timestamp))
        AS step
    FROM ohlcv_data
    WHERE low > 0 AND isfinite(high) AND open BETWEEN low AND high AND close BETWEEN low AND high
)
SELECT symbol, timestamp::DATE AS trade_date, count(*) AS bar_count,
       sqrt(sum(step * step)) AS close_volatility,
       sqrt(sum(pow(ln(high / low), 2)) / (4 * ln(2))) AS range_volatility
FROM bars
GROUP BY ALL
