-- uses: detection_times
SELECT client_id, zone_id, device_id, clock, count(*) AS sightings, min(lag_us) AS min_lag_us,
    max(lag_us) AS max_lag_us,
    count(*) FILTER (lag_us < 0) AS ahead
FROM (SELECT *, epoch_us(created_at) - recorded_us AS lag_us FROM detection_times)
WHERE client_id IS NOT NULL AND zone_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY ALL
