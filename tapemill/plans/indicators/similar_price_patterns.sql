WITH stretches AS (
    SELECT symbol, min(timestamp) OVER recent AS start_time, timestamp AS end_time,
           list(close) OVER recent AS closes
    FROM ohlcv_data
    WHERE isfinite(close) AND close > 0
    WINDOW recent AS (PARTITION BY symbol ORDER BY timestamp ROWS 29 PRECEDING)
    QUALIFY len(closes) = 30
), paired AS (
    SELECT symbol, start_time, end_time, unnest(closes) AS own,
           unnest((SELECT arg_max(closes, end_time) FROM stretches
                 WHERE symbol = 'VELMARA:ZORUSD')) AS wanted
    FROM stretches
    WHERE symbol != 'VELMARA:ZORUSD'
), scored AS (
    SELECT symbol, start_time, end_time, corr(own, wanted) AS similarity
    FROM paired
    GROUP BY symbol, start_time, end_time
    HAVING min(own) < max(own) AND min(wanted) < max(wanted)
    QUALIFY similarity >= max(similarity) OVER (PARTITION BY symbol) - 1e-9
)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY start_time) = 1
