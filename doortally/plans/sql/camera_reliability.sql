-- uses: valid_frames
WITH RECURSIVE fit AS (
    SELECT 0 AS pass, track.client_id, track.zone_id, track.device_id,
        count(*) FILTER (raw_gender = 'Man') AS a, count(*) FILTER (raw_gender = 'Woman') AS b,
        0.8::DOUBLE AS q, 0.5::DOUBLE AS p
    FROM valid_frames
    WHERE raw_gender IN ('Man', 'Woman')
    GROUP BY track
    UNION ALL
    SELECT pass + 1, client_id, zone_id, device_id, a, b,
        (1 + sum(w * a + (1 - w) * b) OVER camera) / (2 + sum(a + b) OVER camera),
        (1 + sum(w) OVER area) / (2 + count(*) OVER area)
    FROM (
        SELECT *, ln(p) + a * ln(q) + b * ln(1 - q) AS log_x, ln(1 - p) + b * ln(q) + a * ln(1 - q) AS log_y,
            1 / (1 + exp(least(log_y - log_x, 700))) AS w
        FROM fit
    )
    WHERE pass < 20
    WINDOW area AS (PARTITION BY client_id, zone_id), camera AS (PARTITION BY client_id, zone_id, device_id)
)
SELECT client_id, zone_id, device_id, count(*) AS tracks, sum(a + b)::BIGINT AS frames,
    max(q) AS accuracy, max(p) AS zone_male_share
FROM fit
WHERE pass = 20
GROUP BY ALL
