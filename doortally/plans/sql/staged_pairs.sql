-- uses: usable_crossings
-- The first-in first-out pairs among the crossings that arrived in each date's business hours.
WITH RECURSIVE staged AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY arrival::DATE, client_id, zone_id, device_id, gender) AS grp,
        row_number() OVER (
            PARTITION BY arrival::DATE, client_id, zone_id, device_id, gender ORDER BY activity_date, activity DESC
        ) AS n
    FROM (SELECT *, make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR AS arrival FROM usable_crossings)
    WHERE hour(arrival) >= 6
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, []::BIGINT[] AS queue, NULL::BIGINT AS served FROM staged
    UNION ALL
    SELECT e.grp, e.n, if(activity = 'in', list_append(queue, e.n), queue[2:]), if(activity = 'out', queue[1], NULL)
    FROM walk w JOIN staged e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT i.arrival::DATE AS run_date, i.date, i.client_id, i.zone_id, i.device_id, i.gender, o.us - i.us AS duration_us,
    make_timestamp(i.us) + INTERVAL 7 HOUR AS time_in, make_timestamp(o.us) + INTERVAL 7 HOUR AS time_out
FROM walk w
JOIN staged i ON i.grp = w.grp AND i.n = w.served
JOIN staged o ON o.grp = w.grp AND o.n = w.n
