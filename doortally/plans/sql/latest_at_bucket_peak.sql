-- uses: bucket_peaks
SELECT DISTINCT date, client_id, zone_id, device_id,
    make_timestamptz(epoch_us(bucket - INTERVAL 7 HOUR)) AS bucket_start,
    visitor_peak, created_at, recording_time, male_peak, female_peak
FROM bucket_peaks
WHERE NOT on_time_only
