-- uses: camera_days
-- Each zone's visitors per date.
SELECT date, client_id, zone_id, sum(visitors)::BIGINT AS visitors FROM camera_days GROUP BY ALL
