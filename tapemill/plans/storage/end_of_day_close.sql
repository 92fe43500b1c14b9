WITH trades AS (
    SELECT *, event_time::DATE AS trade_date, count(*) AS copies,
           coalesce(symbol IS NOT NULL AND isfinite(price) AND price > 0, false) AS usable
    FROM tick_data
    GROUP BY ALL
), judged AS (
    SELECT *, usable AND count(*) OVER neighbors >= 4
              AND abs(price - median(if(usable, price, 0)) OVER neighbors)
                  > 0.1 * median(if(usable, price, 0)) OVER neighbors AS bad
    FROM trades
    WINDOW neighbors AS (
        PARTITION BY symbol, trade_date, usable ORDER BY event_time, seq
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT symbol, trade_date, sum(copies - 1)::BIGINT AS copy_count,
       count(*) FILTER (NOT usable) AS unusable_count,
       count(*) FILTER (bad) AS bad_print_count,
       count(*) FILTER (clean) AS clean_count,
       first(price ORDER BY event_time, seq) FILTER (clean) AS open,
       max(price) FILTER (clean) AS high,
       min(price) FILTER (clean) AS low,
       last(price ORDER BY event_time, seq) FILTER (clean) AS close,
       sum(volume) FILTER (clean AND isfinite(volume)) AS volume
FROM (SELECT *, usable AND NOT bad AS clean FROM judged)
GROUP BY ALL
