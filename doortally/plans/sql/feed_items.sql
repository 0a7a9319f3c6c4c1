-- uses: detection_times
-- What the rows of the three feeds have in common.
SELECT 'line_counts' AS feed, id, created_at, client_id, zone_id, device_id, epoch_us(recording_time) AS event_us,
    camera_type IN ('near', 'far') AS is_known_kind
FROM line_counts
UNION ALL
SELECT 'crossings', id, created_at, client_id, zone_id, device_id, epoch_us(activity_date), activity IN ('in', 'out')
FROM crossings
UNION ALL
SELECT 'detections', id, created_at, client_id, zone_id, device_id, recorded_us, camera_type IN ('near', 'far')
FROM detection_times
