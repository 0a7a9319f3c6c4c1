-- uses: valid_frames
-- The frames that vote together, under each way of cutting tracks into parts.
SELECT 'near track' AS scope, 0::BIGINT AS part, * FROM valid_frames WHERE camera_type = 'near'
UNION ALL
SELECT 'far track', 0, * FROM valid_frames WHERE camera_type = 'far' AND created_at IS NOT NULL
UNION ALL
SELECT 'staging date', epoch_us(arrival::DATE), * FROM valid_frames WHERE camera_type = 'near' AND hour(arrival) >= 6
UNION ALL
SELECT 'arrival slice',
    epoch_us(time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(created_at) - 1)) + INTERVAL 5 MINUTE), *
FROM valid_frames
WHERE camera_type = 'far' AND created_at IS NOT NULL
UNION ALL
SELECT 'appearance', count(*) FILTER (is_return) OVER (PARTITION BY track ORDER BY seen_at), * EXCLUDE (is_return)
FROM (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY track ORDER BY seen_at) + INTERVAL 5 MINUTE AS is_return
    FROM valid_frames
    WHERE camera_type = 'near' AND arrival <= seen_at + INTERVAL 24 HOUR
)
