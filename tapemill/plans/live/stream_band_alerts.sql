SELECT seq, symbol, event_time, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY seq) AS previous_price,
       if(price >= 80, 'red', 'green') AS band
FROM (SELECT DISTINCT * FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price))
QUALIFY (price >= 80) != (previous_price >= 80)
