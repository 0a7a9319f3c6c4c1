-- uses: far_readings
-- Each camera-day's entries by gender, among all readings and among the on-time ones only.
WITH winners AS (
    SELECT *
    FROM (SELECT *, unnest([false, true]) AS on_time_only FROM far_readings)
    WHERE visitor_in IS NOT NULL AND (on_time OR NOT on_time_only)
    QUALIFY row_number() OVER (
        PARTITION BY on_time_only, date, client_id, zone_id, device_id
        ORDER BY visitor_in DESC, recording_time DESC, created_at DESC NULLS LAST,
            male_in DESC NULLS LAST, female_in DESC NULLS LAST
    ) = 1
)
SELECT *, if(female_in >= 0, 'female', NULL) AS gender, if(female_in >= 0, female_in, 0) AS count FROM winners
UNION ALL
SELECT *, if(male_in >= 0, 'male', NULL), if(male_in >= 0, male_in, 0) FROM winners
