SELECT make_timestamptz(epoch_us(mark)) AS window_end, count(*) AS readings, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT client_id || '/' || zone_id || '/' || device_id) AS cameras, min(recording_time) AS oldest_recording,
    count(*) FILTER (
        (make_timestamp(epoch_us(recording_time)) + INTERVAL 7 HOUR)::DATE < (mark + INTERVAL 7 HOUR)::DATE
    ) AS earlier_days
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(created_at) - 1)) + INTERVAL 5 MINUTE AS mark
    FROM line_counts
    WHERE camera_type = 'far' AND created_at IS NOT NULL
)
GROUP BY mark
