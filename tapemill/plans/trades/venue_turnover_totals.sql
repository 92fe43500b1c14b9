WITH trades AS (
    SELECT DISTINCT *, event_time::DATE AS trade_date,
           if(contains(symbol, ':'), split_part(symbol, ':', 1), '') AS venue
    FROM tick_data
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
), totals AS (
    SELECT CASE grouping(trade_date, venue, symbol)
               WHEN 0 THEN 'symbol' WHEN 1 THEN 'venue' WHEN 3
                   THEN 'date' ELSE 'total' END AS grain,
           trade_date, venue, symbol, count(*) AS tick_count,
           count(DISTINCT symbol) AS symbol_count,
           sum(price * volume) AS turnover
    FROM trades
    GROUP BY ROLLUP (trade_date, venue, symbol)
    HAVING count(*) > 0
)
SELECT *, turnover / CASE grain
              WHEN 'symbol' THEN sum(turnover) OVER (PARTITION BY grain, trade_date, venue)
              WHEN 'venue' THEN sum(turnover) OVER (PARTITION BY grain, trade_date)
              WHEN 'date' THEN sum(turnover) OVER (PARTITION BY grain) END AS parent_share
FROM totals
