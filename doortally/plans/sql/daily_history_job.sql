-- uses: day_totals, staged_pairs
WITH dwell AS (
    SELECT date, client_id, zone_id, device_id, gender,
        ((2 * sum(duration_us) + count(*)) // (2 * count(*)))::BIGINT AS avg_dwell_us
    FROM staged_pairs
    WHERE date = run_date
    GROUP BY ALL
)
SELECT date, client_id, client_name, zone_id, zone_name, gender, '' AS age, count, avg_dwell_us
FROM day_totals LEFT JOIN dwell USING (date, client_id, zone_id, device_id, gender)
WHERE NOT on_time_only
