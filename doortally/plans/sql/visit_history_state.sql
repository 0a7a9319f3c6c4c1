-- uses: far_visits
SELECT date, client_id, c.name AS client_name, zone_id, zone_name, gender, age, count(*) AS count,
    ((2 * sum(duration_us) + count(*)) // (2 * count(*)))::BIGINT AS avg_dwell_us
FROM far_visits
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
WHERE date IS NOT NULL AND gender IS NOT NULL
GROUP BY ALL
