-- The entries and exits of known zones, each id once, with their local time.
SELECT DISTINCT *, epoch_us(activity_date) AS us, make_timestamp(us) + INTERVAL 7 HOUR AS wall, wall::DATE AS date
FROM crossings
WHERE client_id IS NOT NULL AND zone_id IS NOT NULL AND activity_date IS NOT NULL AND activity IN ('in', 'out')
