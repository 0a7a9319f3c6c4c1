-- uses: usable_crossings
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date, client_id, zone_id, device_id, gender) AS grp,
        row_number() OVER (PARTITION BY date, client_id, zone_id, device_id, gender ORDER BY us, activity DESC) AS n
    FROM usable_crossings
    WHERE epoch_us(created_at) - us <= 86400000000
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, []::BIGINT[] AS queue, NULL::BIGINT AS served FROM events
    UNION ALL
    SELECT e.grp, e.n, if(activity = 'in', list_append(queue, e.n), queue[2:]), if(activity = 'out', queue[1], NULL)
    FROM walk w JOIN events e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT i.date, i.client_id, i.zone_id, i.device_id, i.gender,
    row_number() OVER (PARTITION BY i.grp ORDER BY i.us, o.us NULLS LAST) AS pair_no,
    i.activity_date AS time_in, o.activity_date AS time_out, o.us - i.us AS dwell_us
FROM events i
LEFT JOIN walk w ON w.grp = i.grp AND w.served = i.n
LEFT JOIN events o ON o.grp = w.grp AND o.n = w.n
WHERE i.activity = 'in'
