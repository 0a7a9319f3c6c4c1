-- uses: far_readings
WITH cameras AS (
    SELECT date, client_id, client_name, zone_id, zone_name, bucket, device_id, max(visitor_peak) AS crowd
    FROM far_readings
    WHERE visitor_peak > 0
    GROUP BY ALL
), zones AS (
    SELECT * EXCLUDE (device_id, crowd), sum(crowd)::BIGINT AS crowd FROM cameras GROUP BY ALL
), hours AS (
    SELECT * EXCLUDE (bucket, crowd), hour(bucket)::INT AS hour, max(crowd) AS crowd FROM zones GROUP BY ALL
)
SELECT * EXCLUDE (hour, crowd),
    (row_number() OVER (PARTITION BY date, client_id, zone_id ORDER BY crowd DESC, hour))::INT AS rank, hour, crowd
FROM hours
QUALIFY rank <= 3
