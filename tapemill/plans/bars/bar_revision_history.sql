WITH versions AS (
    SELECT *
    FROM bar_updates
    WHERE timestamp IS NOT NULL AND symbol IS NOT NULL
    QUALIFY [open, high, low, close, volume] IS DISTINCT FROM
        lag([open, high, low, close, volume])
            OVER (PARTITION BY timestamp, symbol ORDER BY update_id)
)
SELECT timestamp, symbol, row_number() OVER bar AS version_number, open, high, low, close, volume,
       update_id AS valid_from_id, lead(update_id) OVER bar AS valid_to_id
FROM versions
WINDOW bar AS (PARTITION BY timestamp, symbol ORDER BY update_id)
