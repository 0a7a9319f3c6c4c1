-- uses: usable_crossings
WITH RECURSIVE kept AS (
    SELECT *
    FROM usable_crossings
    QUALIFY activity = 'in'
        OR row_number() OVER (PARTITION BY client_id, zone_id, device_id, activity, us ORDER BY id) = 1
), events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date, client_id, zone_id, device_id) AS grp,
        row_number() OVER (PARTITION BY date, client_id, zone_id, device_id ORDER BY us, activity DESC, id) AS n
    FROM kept
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, []::BIGINT[] AS queue, NULL::BIGINT AS served FROM events
    UNION ALL
    SELECT e.grp, e.n, if(activity = 'in', list_append(queue, e.n), queue[2:]), if(activity = 'out', queue[1], NULL)
    FROM walk w JOIN events e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT i.date, i.client_id, i.zone_id, i.device_id, i.activity_date AS time_in, o.activity_date AS time_out,
    i.gender AS gender_in, o.gender AS gender_out, o.us - i.us AS dwell_us
FROM walk w
JOIN events i ON i.grp = w.grp AND i.n = w.served
JOIN events o ON o.grp = w.grp AND o.n = w.n
