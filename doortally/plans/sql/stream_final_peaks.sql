-- uses: far_readings, bucket_peaks
-- The result when all files come in one batch.
WITH clocks AS (
    SELECT client_id, zone_id, device_id,
        make_timestamp(max(epoch_us(least(recording_time, created_at)))) + INTERVAL 7 HOUR AS clock
    FROM far_readings
    WHERE visitor_peak IS NOT NULL AND created_at <= now() + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT date, client_id, client_name, zone_id, zone_name, device_id, bucket_label AS hour, gender, count,
    coalesce(bucket + INTERVAL 35 MINUTE <= clock, false) AS is_final
FROM bucket_peaks LEFT JOIN clocks USING (client_id, zone_id, device_id)
WHERE NOT on_time_only
