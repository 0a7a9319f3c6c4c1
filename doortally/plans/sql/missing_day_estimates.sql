-- uses: feed_reconciliation
WITH calendar AS (
    SELECT client_id, zone_id, device_id, median(counter_entries / crossing_entries) AS ratio,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM feed_reconciliation
    WHERE coalesce(counter_entries, crossing_entries) IS NOT NULL
    GROUP BY client_id, zone_id, device_id
    HAVING count(counter_entries) > 0
), counted AS (
    SELECT client_id, zone_id, device_id, date, date AS counted_on, counter_entries AS n
    FROM feed_reconciliation
    WHERE counter_entries IS NOT NULL
)
SELECT date, client_id, zone_id, device_id,
    CASE
        WHEN counter_entries IS NOT NULL THEN 'counter'
        WHEN crossing_entries * ratio IS NOT NULL THEN 'crossings'
        ELSE 'interpolated'
    END AS source,
    coalesce(
        counter_entries, crossing_entries * ratio,
        (a.n * (b.counted_on - date) + b.n * (date - a.counted_on)) / (b.counted_on - a.counted_on), a.n, b.n
    ) AS visitors
FROM calendar
LEFT JOIN feed_reconciliation USING (client_id, zone_id, device_id, date)
ASOF LEFT JOIN counted a USING (client_id, zone_id, device_id, date)
LEFT JOIN LATERAL (
    SELECT min(counted_on) AS counted_on, arg_min(n, counted_on) AS n
    FROM counted c
    WHERE (c.client_id, c.zone_id, c.device_id) = (calendar.client_id, calendar.zone_id, calendar.device_id)
        AND c.counted_on > calendar.date
) b ON true
