-- uses: monitor_peak
SELECT row_number() OVER (ORDER BY date, client_id, zone_id, hour, gender NULLS LAST, count) AS id,
    TIMESTAMPTZ '2024-03-18 00:00:00+07' AS created_at, TIMESTAMPTZ '2024-03-18 00:00:00+07' AS updated_at, *
FROM monitor_peak
