-- uses: export_attributes
-- Every export line with the typed attributes of all three feeds, and its outcome.
WITH items AS (
    SELECT line_no, map(list(name), list(a)) AS item FROM export_attributes a GROUP BY line_no
), typed AS (
    SELECT line_no, feed,
        CASE WHEN json_valid(payload) THEN json_type(payload, '$.Item') = 'OBJECT' END AS well_formed,
        item['id'].text AS id, item['camera_type'].text AS camera_type,
        item['created_at'].instant AS created_at, item['updated_at'].instant AS updated_at,
        make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR AS local_arrival,
        item['recording_time'].instant AS recording_time, item['recording_time'].text AS recording_text,
        item['activity_date'].instant AS activity_date, item['activity'].text AS activity,
        item['client_id'].whole AS client_id, item['zone_id'].whole AS zone_id, item['device_id'].whole AS device_id,
        item['session_id'].text AS session_id, item['object_id'].text AS object_id,
        item['gender'].text AS gender, item['emotion'].text AS emotion,
        try_cast(item['age'].whole AS INT) AS age, item['confidence'].real_number AS confidence,
        [try_cast(item[name].whole AS INT) FOR name IN [
            'visitor_peak', 'female_peak', 'male_peak', 'visitor_in', 'female_in', 'male_in',
            'visitor_out', 'female_out', 'male_out'
        ]] AS counters
    FROM feed_export LEFT JOIN items USING (line_no)
)
SELECT *,
    CASE
        WHEN feed NOT IN ('line_counts', 'crossings', 'detections') THEN 'unknown_feed'
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN feed = 'line_counts' AND camera_type IS DISTINCT FROM 'far' THEN 'other_camera'
        WHEN feed = 'detections' AND camera_type IS DISTINCT FROM 'near' THEN 'other_camera'
        WHEN created_at IS NULL THEN 'bad_created_at'
        WHEN feed <> 'line_counts' AND hour(local_arrival) < 6 THEN 'outside_hours'
        WHEN feed = 'line_counts' AND list_count(counters) + list_count([client_id, zone_id, device_id]) < 12
            THEN 'bad_number'
        ELSE 'loaded'
    END AS outcome
FROM typed
