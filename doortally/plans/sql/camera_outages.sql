-- uses: far_readings
WITH service AS (
    SELECT client_id, zone_id, device_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS midnight
    FROM far_readings
    GROUP BY client_id, zone_id, device_id
), instants AS (
    SELECT date, client_id, zone_id, device_id, wall FROM far_readings WHERE hour(wall) >= 6
    UNION
    SELECT midnight::DATE, client_id, zone_id, device_id, midnight + to_hours(unnest([6, 24])) FROM service
), gaps AS (
    SELECT *, lead(wall) OVER (PARTITION BY date, client_id, zone_id, device_id ORDER BY wall) AS next_wall
    FROM instants
)
SELECT date, client_id, zone_id, device_id, make_timestamptz(epoch_us(wall - INTERVAL 7 HOUR)) AS gap_start,
    make_timestamptz(epoch_us(next_wall - INTERVAL 7 HOUR)) AS gap_end, epoch_us(next_wall) - epoch_us(wall) AS gap_us
FROM gaps
WHERE next_wall > wall + INTERVAL 2 HOUR
