-- uses: usable_crossings
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY client_id, zone_id, gender) AS grp,
        row_number() OVER (PARTITION BY client_id, zone_id, gender, activity ORDER BY us, device_id) AS n
    FROM usable_crossings
), choices AS MATERIALIZED (
    SELECT i.grp, i.n, list(o.n) AS exits
    FROM events i LEFT JOIN events o ON o.grp = i.grp AND o.activity = 'out' AND o.us - i.us BETWEEN 1 AND 7200000000
    WHERE i.activity = 'in'
    GROUP BY ALL
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, NULL::BIGINT AS taken, []::BIGINT[] AS used FROM events
    UNION ALL
    SELECT c.grp, c.n, list_min([x FOR x IN exits IF NOT list_contains(used, x)]) AS choice, list_append(used, choice)
    FROM walk w JOIN choices c ON c.grp = w.grp AND c.n = w.n + 1
)
SELECT i.client_id, i.zone_id, i.gender, row_number() OVER (PARTITION BY i.grp ORDER BY i.n) AS pair_no,
    i.device_id AS device_in, i.activity_date AS time_in, o.device_id AS device_out, o.activity_date AS time_out,
    o.us - i.us AS dwell_us
FROM walk w
JOIN events i ON i.grp = w.grp AND i.activity = 'in' AND i.n = w.n
JOIN events o ON o.grp = w.grp AND o.activity = 'out' AND o.n = w.taken
