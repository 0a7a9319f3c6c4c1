WITH RECURSIVE kept AS (
    SELECT *, make_timestamp(epoch_us(activity_date)) + INTERVAL 7 HOUR AS wall
    FROM crossings
    WHERE client_id IS NOT NULL AND activity_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, activity_date ORDER BY id) = 1
), events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY client_id, wall::DATE, gender) AS grp,
        row_number() OVER (PARTITION BY client_id, wall::DATE, gender ORDER BY wall) AS n
    FROM kept
    WHERE activity IN ('in', 'out')
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, []::BIGINT[] AS stack, NULL::BIGINT AS closed FROM events
    UNION ALL
    SELECT e.grp, e.n, if(activity = 'in', list_prepend(e.n, stack), stack[2:]), if(activity = 'out', stack[1], NULL)
    FROM walk w JOIN events e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT i.client_id, i.gender,
    strftime(i.wall, '%Y-%m-%d %H:%M:%S.%f+07:00') AS activity_time_in,
    strftime(o.wall, '%Y-%m-%d %H:%M:%S.%f+07:00') AS activity_time_out
FROM events i
LEFT JOIN walk w ON w.grp = i.grp AND w.closed = i.n
LEFT JOIN events o ON o.grp = w.grp AND o.n = w.n
WHERE i.activity = 'in'
