-- uses: valid_frames
-- Each track's start and end in microseconds, over all its frames and over its far frames only.
SELECT far_only, track, track.object_id,
    dense_rank() OVER (ORDER BY track.client_id, track.zone_id, track.device_id, track.session_id) AS session,
    epoch_us(min(seen_at)) AS starts, epoch_us(max(seen_at)) AS ends
FROM (SELECT *, unnest([false, true]) AS far_only FROM valid_frames)
WHERE seen_at IS NOT NULL AND (camera_type = 'far' OR NOT far_only)
GROUP BY far_only, track
