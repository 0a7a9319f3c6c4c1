-- uses: pair_fifo
SELECT date, client_id, zone_id, device_id, gender, count(*) AS pairs,
    ((2 * sum(dwell_us) + count(*)) // (2 * count(*)))::BIGINT AS avg_dwell_us
FROM pair_fifo
GROUP BY ALL
