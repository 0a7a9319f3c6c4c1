-- uses: bucket_peaks
SELECT date, client_id, client_name, zone_id, zone_name, hour_label AS hour, gender, '' AS age, max(count) AS count
FROM bucket_peaks
WHERE NOT on_time_only
GROUP BY ALL
