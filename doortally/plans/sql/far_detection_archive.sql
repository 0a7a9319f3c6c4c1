SELECT created_at, client_id, device_id, zone_id, gender, updated_at, session_id, confidence, object_id, id,
    camera_type, age
FROM detections
WHERE camera_type = 'far'
