-- Usable counter readings with their local times, bucket and names.
SELECT r.*, c.name AS client_name, z.zone_name,
    make_timestamp(epoch_us(recording_time)) + INTERVAL 7 HOUR AS wall,
    wall::DATE AS date,
    time_bucket(INTERVAL 5 MINUTE, wall) AS bucket,
    strftime(bucket, '%H:%M - ') || strftime(bucket + INTERVAL 5 MINUTE, '%H:%M') AS bucket_label,
    strftime(bucket, '%H:00 - ') || (hour(bucket) + 1) % 24 || ':00' AS hour_label,
    coalesce((make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE <= date, false) AS on_time
FROM line_counts r
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
WHERE camera_type = 'far' AND client_id IS NOT NULL AND zone_id IS NOT NULL AND device_id IS NOT NULL
    AND recording_time IS NOT NULL
