-- uses: far_readings
WITH seen AS (
    SELECT date, client_id, zone_id, device_id, bucket, max(visitor_peak) AS peak
    FROM far_readings
    WHERE visitor_peak >= 0
    GROUP BY ALL
), grid AS (
    SELECT client_id, zone_id, device_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 5 MINUTE)) AS bucket
    FROM seen
    GROUP BY date, client_id, zone_id, device_id
)
SELECT client_id, zone_id, device_id, make_timestamptz(epoch_us(g.bucket - INTERVAL 7 HOUR)) AS bucket_start,
    g.bucket = s.bucket AS observed, if(s.bucket >= g.bucket - INTERVAL 30 MINUTE, peak, NULL) AS peak
FROM grid g ASOF JOIN seen s USING (client_id, zone_id, device_id, bucket)
