WITH steps AS (
    SELECT timestamp, close, lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS previous
    FROM ohlcv_data
    WHERE isfinite(close) AND close > 0
    QUALIFY previous IS NOT NULL
), minutes AS (
    SELECT timestamp, count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners,
           count(*) FILTER (close = previous) AS unchanged, avg(close / previous) AS ratio
    FROM steps
    GROUP BY timestamp
)
SELECT * EXCLUDE (ratio),
       sum(advancers - decliners) OVER (ORDER BY timestamp)::BIGINT AS advance_decline_line,
       100 * product(ratio) OVER (ORDER BY timestamp) AS index_level
FROM minutes
