-- uses: resolved_units
SELECT date, track.client_id, c.name AS client_name, track.zone_id, zone_name, gender, age, emotion, count(*) AS count,
    ((2 * sum(duration_us) + count(*)) // (2 * count(*)))::BIGINT AS avg_dwell_us
FROM resolved_units
LEFT JOIN master_client c ON c.id = track.client_id
LEFT JOIN master_zone z ON z.id = track.zone_id
WHERE scope = 'staging date' AND epoch_us(date) = part
GROUP BY ALL
