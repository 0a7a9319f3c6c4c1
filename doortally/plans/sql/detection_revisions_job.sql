SELECT id, created_at, updated_at, recording_time, client_id, zone_id, device_id, session_id, object_id, camera_type,
    gender, age, emotion, confidence
FROM detections
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC, created_at DESC, recording_time DESC, client_id DESC, zone_id DESC, device_id DESC,
        session_id DESC, object_id DESC, camera_type DESC, gender DESC, age DESC, emotion DESC, confidence DESC
) = 1
