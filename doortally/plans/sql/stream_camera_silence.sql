WITH heard AS (
    SELECT DISTINCT client_id, zone_id, device_id, created_at AS last_heard
    FROM line_counts
    WHERE camera_type = 'far' AND client_id IS NOT NULL AND zone_id IS NOT NULL AND device_id IS NOT NULL
        AND created_at IS NOT NULL
)
SELECT *, make_timestamptz(epoch_us(last_heard) + 7200000000) AS raised_at,
    lead(last_heard) OVER (PARTITION BY client_id, zone_id, device_id ORDER BY last_heard) AS resumed_at
FROM heard
QUALIFY coalesce(resumed_at, max(last_heard) OVER ()) > raised_at
