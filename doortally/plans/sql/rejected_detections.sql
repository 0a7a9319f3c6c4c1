SELECT *,
    CASE
        WHEN camera_type IS NULL OR camera_type NOT IN ('near', 'far') THEN 'bad_camera_type'
        WHEN client_id IS NULL OR zone_id IS NULL OR device_id IS NULL THEN 'no_camera'
        WHEN regexp_full_match(session_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') IS NOT TRUE
            THEN 'bad_session_id'
        WHEN NOT regexp_full_match(object_id, '\d+') OR try_cast(object_id AS INT) IS NULL THEN 'bad_object_id'
    END AS reason
FROM detections
WHERE reason IS NOT NULL
