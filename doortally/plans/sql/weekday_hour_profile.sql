-- uses: zone_crossings
WITH hours AS (
    SELECT client_id, zone_id, date, clock_hour, count(*) FILTER (hour(wall) = clock_hour) AS n
    FROM (SELECT *, unnest(range(24)) AS clock_hour FROM zone_crossings WHERE activity = 'in')
    GROUP BY ALL
)
SELECT client_id, zone_id, isodow(date)::INT AS weekday, clock_hour::INT AS hour, count(*)::INT AS open_days,
    sum(n)::BIGINT AS entries, avg(n) AS mean_entries, max(n) AS max_entries
FROM hours
GROUP BY ALL
