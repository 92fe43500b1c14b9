WITH bars AS (
    SELECT 'ohlcv_data' AS table_name, timestamp AS row_time, * FROM ohlcv_data
    UNION ALL BY NAME
    SELECT 'bar_updates' AS table_name, timestamp AS row_time, * FROM bar_updates
), keyed AS (
    SELECT table_name, symbol, row_time FROM bars
    UNION ALL
    SELECT 'tick_data', symbol, event_time FROM tick_data
), offences AS (
    SELECT table_name, 'null_time' AS rule_name, symbol, row_time FROM keyed WHERE row_time IS NULL
    UNION ALL
    SELECT table_name, 'null_symbol', symbol, row_time FROM keyed WHERE symbol IS NULL
    UNION ALL
    SELECT table_name, 'repeated_key', symbol, row_time FROM keyed
    WHERE symbol IS NOT NULL AND row_time IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, symbol, row_time) > 1
    UNION ALL
    SELECT table_name, 'null_measure', symbol, row_time FROM bars
    WHERE list_count([open, high, low, close, volume]) < 5
    UNION ALL
    SELECT table_name, 'impossible_bar', symbol, row_time FROM bars
    WHERE list_count([open, high, low, close, volume]) = 5 AND NOT (
        open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0
        AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
            AND isfinite(volume))
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
