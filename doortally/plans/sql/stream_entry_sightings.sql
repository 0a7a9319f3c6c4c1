-- uses: zone_crossings, valid_frames
WITH sightings AS (
    SELECT track.client_id, track.zone_id, track, epoch_us(seen_at - INTERVAL 7 HOUR) AS us
    FROM valid_frames
    WHERE camera_type = 'near' AND arrival <= seen_at + INTERVAL 24 HOUR
)
SELECT id, e.client_id, e.zone_id, activity_date, count(DISTINCT track) AS tracks, min(s.us - e.us) AS first_delay_us
FROM zone_crossings e
LEFT JOIN sightings s ON s.client_id = e.client_id AND s.zone_id = e.zone_id AND s.us BETWEEN e.us AND e.us + 5000000
WHERE activity = 'in' AND epoch_us(created_at) - e.us <= 86400000000
GROUP BY ALL
