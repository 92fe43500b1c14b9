SELECT partition_id, lag(record_offset) OVER log + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER log - 1 AS missing_count,
       lag(appended_at) OVER log AS before_time, appended_at AS after_time
FROM topic_records
WINDOW log AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
