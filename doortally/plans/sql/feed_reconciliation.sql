-- uses: camera_days, zone_crossings, track_spans
WITH crossed AS (
    SELECT date, client_id, zone_id, device_id, count(*) AS crossing_entries
    FROM zone_crossings
    WHERE activity = 'in' AND device_id IS NOT NULL
    GROUP BY ALL
), tracked AS (
    SELECT make_timestamp(starts)::DATE AS date, track.client_id, track.zone_id, track.device_id, count(*) AS far_tracks
    FROM track_spans
    WHERE far_only
    GROUP BY ALL
)
SELECT date, client_id, zone_id, device_id, visitors AS counter_entries, crossing_entries, far_tracks,
    visitors - crossing_entries AS difference
FROM camera_days
FULL JOIN crossed USING (date, client_id, zone_id, device_id)
FULL JOIN tracked USING (date, client_id, zone_id, device_id)
