-- uses: far_readings
-- Each camera's five-minute peaks by gender, among all readings and among the on-time ones only.
WITH winners AS (
    SELECT *
    FROM (SELECT *, unnest([false, true]) AS on_time_only FROM far_readings)
    WHERE visitor_peak IS NOT NULL AND (on_time OR NOT on_time_only)
    QUALIFY row_number() OVER (
        PARTITION BY on_time_only, bucket, client_id, zone_id, device_id
        ORDER BY visitor_peak DESC, created_at DESC NULLS LAST, recording_time DESC,
            male_peak DESC NULLS LAST, female_peak DESC NULLS LAST
    ) = 1
)
SELECT *, if(female_peak >= 0, 'female', NULL) AS gender, if(female_peak >= 0, female_peak, 0) AS count FROM winners
UNION ALL
SELECT *, if(male_peak >= 0, 'male', NULL), if(male_peak >= 0, male_peak, 0) FROM winners
