-- uses: valid_frames
WITH frames AS (
    SELECT track, seen_at, min(emotion) AS from_emotion
    FROM valid_frames
    WHERE camera_type = 'near' AND seen_at IS NOT NULL AND emotion IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT track.client_id, track.zone_id, from_emotion, to_emotion, count(*) AS transitions
    FROM (SELECT *, lead(from_emotion) OVER (PARTITION BY track ORDER BY seen_at) AS to_emotion FROM frames)
    WHERE to_emotion IS NOT NULL
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY client_id, zone_id, from_emotion) AS share FROM counts
