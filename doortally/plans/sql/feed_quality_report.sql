-- uses: feed_items
SELECT feed, (make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR)::DATE AS date,
    count(*) AS row_count, count(*) - count(DISTINCT id) AS repeats,
    count(*) FILTER (client_id IS NULL OR zone_id IS NULL OR device_id IS NULL) AS no_camera,
    count(*) FILTER (event_us IS NULL) AS no_time, count(*) FILTER (is_known_kind IS NOT TRUE) AS odd_kind,
    count(*) FILTER (epoch_us(created_at) - event_us > 300000000) AS late
FROM feed_items
GROUP BY ALL
