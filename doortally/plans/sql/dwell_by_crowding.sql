-- uses: pair_fifo, far_readings
WITH crowds AS (
    SELECT client_id, zone_id, device_id, recording_time AS time_in, max(visitor_peak) AS crowd
    FROM far_readings
    WHERE visitor_peak >= 0
    GROUP BY ALL
)
SELECT client_id, zone_id,
    CASE
        WHEN crowd IS NULL OR epoch_us(p.time_in) - epoch_us(c.time_in) > 1800000000 THEN 'unknown'
        WHEN crowd = 0 THEN 'empty'
        WHEN crowd <= 4 THEN 'light'
        ELSE 'busy'
    END AS crowding,
    count(*) AS pairs, ((2 * sum(dwell_us) + count(*)) // (2 * count(*)))::BIGINT AS avg_dwell_us
FROM pair_fifo p ASOF LEFT JOIN crowds c USING (client_id, zone_id, device_id, time_in)
GROUP BY ALL
