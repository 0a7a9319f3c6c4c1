-- uses: export_lines
SELECT line_no, local_arrival::DATE AS date, id, created_at, updated_at, recording_text AS recording_time,
    client_id, zone_id, device_id, session_id, object_id, gender, age, emotion, confidence
FROM export_lines
WHERE feed = 'detections' AND outcome = 'loaded'
