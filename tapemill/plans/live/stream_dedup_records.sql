SELECT partition_id, record_offset, appended_at, octet_length(payload) AS payload_bytes
FROM topic_records
WINDOW sightings AS (PARTITION BY payload ORDER BY appended_at, partition_id, record_offset)
QUALIFY payload IS NULL
    OR coalesce(lag(appended_at) OVER sightings < appended_at - INTERVAL 60 SECOND, true)
