-- uses: zone_crossings
-- Each zone's occupancy, walked crossing by crossing, among all crossings and among the on-time ones only.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY on_time_only, date, client_id, zone_id) AS grp,
        row_number() OVER (PARTITION BY on_time_only, date, client_id, zone_id ORDER BY us, activity DESC) AS n
    FROM (SELECT *, unnest([false, true]) AS on_time_only FROM zone_crossings)
    WHERE epoch_us(created_at) - us <= 86400000000 OR NOT on_time_only
), walk AS (
    SELECT DISTINCT grp, 0::BIGINT AS n, 0::BIGINT AS inside, false AS ignored FROM events
    UNION ALL
    SELECT e.grp, e.n, if(activity = 'in', inside + 1, greatest(inside - 1, 0)), activity = 'out' AND inside = 0
    FROM walk w JOIN events e ON e.grp = w.grp AND e.n = w.n + 1
)
SELECT on_time_only, client_id, zone_id,
    make_timestamptz(epoch_us(time_bucket(INTERVAL 5 MINUTE, make_timestamp(us)))) AS bucket_start,
    count(*) FILTER (activity = 'in') AS entries, count(*) FILTER (activity = 'out') AS exits,
    count(*) FILTER (ignored) AS ignored_exits, max(inside) AS peak, arg_max(inside, n) AS closing
FROM events JOIN walk USING (grp, n)
GROUP BY ALL
