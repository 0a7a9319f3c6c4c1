-- uses: bucket_peaks
SELECT *, CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (
    SELECT date, client_id, client_name, zone_id, zone_name, hour_label AS hour, gender,
        max(count) FILTER (on_time_only) AS old_count, max(count) FILTER (NOT on_time_only) AS new_count
    FROM bucket_peaks
    GROUP BY ALL
)
WHERE old_count IS DISTINCT FROM new_count
