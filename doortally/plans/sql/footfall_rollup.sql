-- uses: camera_days
SELECT level, if(level = 'all', NULL, d.client_id) AS client_id, if(level = 'zone', d.zone_id, NULL) AS zone_id,
    week_start,
    sum(visitors)::BIGINT AS visitors, count(*) AS camera_days,
    count(DISTINCT (d.client_id, d.zone_id, device_id)) AS cameras
FROM (
    SELECT *, unnest([date_trunc('week', date)::DATE, NULL]) AS week_start
    FROM (SELECT *, unnest(['zone', 'client', 'all']) AS level FROM camera_days)
) d
GROUP BY 1, 2, 3, 4
