-- uses: valid_frames
WITH gaps AS (
    SELECT track, seen_at,
        seen_at > lag(seen_at) OVER (PARTITION BY track ORDER BY seen_at) + INTERVAL 5 MINUTE AS is_return
    FROM valid_frames
    WHERE seen_at IS NOT NULL
), numbered AS (
    SELECT *, (1 + count(*) FILTER (is_return) OVER (PARTITION BY track ORDER BY seen_at))::INT AS appearance_no
    FROM gaps
)
SELECT unnest(track), appearance_no, min(seen_at) AS time_in, max(seen_at) AS time_out,
    epoch_us(time_out) - epoch_us(time_in) AS duration_us, count(*) AS sightings
FROM numbered
GROUP BY track, appearance_no
