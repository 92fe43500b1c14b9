WITH ranges AS (
    SELECT symbol, max(price) - min(price) AS volatility
    FROM tick_data
    WHERE event_time > '2025-06-12 15:59:00+00'
    GROUP BY symbol
)
SELECT *,
       row_number() OVER (ORDER BY volatility DESC NULLS FIRST, symbol NULLS LAST) AS sort_position
FROM ranges
