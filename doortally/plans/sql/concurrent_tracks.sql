-- uses: valid_frames
WITH spans AS (
    SELECT seen_at::DATE AS date, track.client_id, track.zone_id, track, min(seen_at) AS starts, max(seen_at) AS ends
    FROM valid_frames
    WHERE camera_type = 'far' AND seen_at IS NOT NULL
    GROUP BY ALL
), crowds AS (
    SELECT date, client_id, zone_id, a.track, a.starts, count(*) AS present
    FROM spans a JOIN spans b USING (date, client_id, zone_id)
    WHERE a.starts BETWEEN b.starts AND b.ends
    GROUP BY ALL
)
SELECT date, client_id, zone_id, count(*) AS tracks, max(present) AS peak,
    first(starts ORDER BY present DESC, starts) AS peak_at
FROM crowds
GROUP BY ALL
