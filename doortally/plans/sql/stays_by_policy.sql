-- uses: usable_crossings
-- Every entry and its exit, if any, under four policies, by walking each group with a list of open entries.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date, client_id, zone_id, device_id, gender) AS grp,
        row_number() OVER (PARTITION BY date, client_id, zone_id, device_id, gender ORDER BY us, activity DESC, id) AS n
    FROM usable_crossings
), walk AS (
    SELECT unnest(['fifo', 'lifo', 'latest', 'earliest']) AS policy, grp, 0::BIGINT AS n,
        []::BIGINT[] AS waiting, NULL::BIGINT AS served
    FROM events
    WHERE events.n = 1
    UNION ALL
    SELECT policy, e.grp, e.n,
        CASE
            WHEN activity = 'out' THEN waiting[2:]
            WHEN policy = 'fifo' THEN list_append(waiting, e.n)
            WHEN policy = 'lifo' THEN list_prepend(e.n, waiting)
            WHEN policy = 'latest' THEN [e.n]
            ELSE [coalesce(waiting[1], e.n)]
        END,
        if(activity = 'out', waiting[1], NULL)
    FROM walk w JOIN events e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT entered.policy, i.id AS id_in, o.id AS id_out, i.date, i.client_id, i.zone_id, i.device_id, i.gender,
    row_number() OVER (PARTITION BY entered.policy, i.grp ORDER BY i.us, o.us NULLS LAST) AS pair_no,
    i.activity_date AS time_in, o.activity_date AS time_out, o.us - i.us AS dwell_us
FROM walk entered
JOIN events i ON i.grp = entered.grp AND i.n = entered.n AND i.activity = 'in'
LEFT JOIN walk w ON w.policy = entered.policy AND w.grp = i.grp AND w.served = i.n
LEFT JOIN events o ON o.grp = w.grp AND o.n = w.n
