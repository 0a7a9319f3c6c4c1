SELECT min(id) AS id, (make_timestamp(epoch_us(recording_time)) + INTERVAL 7 HOUR)::DATE AS date,
    * EXCLUDE (id, camera_type), count(*) AS copies
FROM line_counts
WHERE camera_type = 'far' AND recording_time IS NOT NULL
GROUP BY ALL
