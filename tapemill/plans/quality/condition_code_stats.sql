WITH coded AS (
    SELECT symbol, volume, count(*) OVER (PARTITION BY symbol) AS all_trades,
           unnest(if(len(codes) > 0, list_distinct(codes), [NULL])) AS code
    FROM topic_trades
)
SELECT symbol, code, count(*) AS trade_count, sum(volume) AS volume,
       count(*) / max(all_trades) AS trade_share
FROM coded
GROUP BY ALL
