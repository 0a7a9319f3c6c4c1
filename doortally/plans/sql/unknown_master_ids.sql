-- uses: feed_items
SELECT kind, missing_id, count(*) FILTER (feed = 'line_counts') AS readings,
    count(*) FILTER (feed = 'crossings') AS crossings,
    count(*) FILTER (feed = 'detections') AS detections, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (
    SELECT 'client' AS kind, client_id AS missing_id, * FROM feed_items ANTI JOIN master_client m ON m.id = client_id
    UNION ALL
    SELECT 'zone', zone_id, * FROM feed_items ANTI JOIN master_zone m ON m.id = zone_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
