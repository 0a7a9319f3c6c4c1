-- uses: detection_times
-- The detections that belong to a track, with the gender both raw and recoded.
SELECT id, created_at, camera_type,
    {client_id: client_id, zone_id: zone_id, device_id: device_id,
        session_id: lower(session_id), object_id: try_cast(object_id AS INT)} AS track,
    seen_at, gender AS raw_gender,
    CASE WHEN camera_type = 'far' THEN gender WHEN gender = 'Man' THEN 'male' ELSE 'female' END AS gender,
    age, emotion, if(isfinite(confidence), confidence, NULL) AS confidence,
    make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR AS arrival
FROM detection_times
WHERE camera_type IN ('near', 'far') AND client_id IS NOT NULL AND zone_id IS NOT NULL AND device_id IS NOT NULL
    AND regexp_full_match(session_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
    AND regexp_full_match(object_id, '\d+') AND try_cast(object_id AS INT) IS NOT NULL
