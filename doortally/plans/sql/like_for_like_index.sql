-- uses: camera_days
WITH RECURSIVE fit AS (
    SELECT 0 AS pass, date, [client_id, zone_id, device_id] AS camera, visitors, 1::DOUBLE AS factor
    FROM camera_days
    WHERE visitors > 0
    UNION ALL
    SELECT pass + 1, date, camera, visitors,
        sum(visitors) OVER (PARTITION BY date) / sum(level) OVER (PARTITION BY date)
    FROM (SELECT *, sum(visitors) OVER (PARTITION BY camera) / sum(factor) OVER (PARTITION BY camera) AS level FROM fit)
    WHERE pass < 20
)
SELECT date, count(*) AS cameras, sum(visitors)::BIGINT AS visitors,
    100 * max(factor) / avg(max(factor)) OVER () AS traffic_index
FROM fit
WHERE pass = 20
GROUP BY date
