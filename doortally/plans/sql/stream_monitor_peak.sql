-- uses: bucket_peaks
SELECT date, client_id, client_name, zone_id, zone_name, device_id, bucket_label AS hour, gender, count
FROM bucket_peaks
WHERE on_time_only
