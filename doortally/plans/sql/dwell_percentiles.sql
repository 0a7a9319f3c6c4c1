-- uses: pair_fifo
SELECT client_id, zone_id, gender, count(*) AS pairs,
    quantile_cont(dwell_us / 1e6, 0.5) AS p50_s, quantile_cont(dwell_us / 1e6, 0.9) AS p90_s,
    quantile_cont(dwell_us / 1e6, 0.99) AS p99_s, avg((dwell_us < 60000000)::INT) AS short_share
FROM pair_fifo
GROUP BY ALL
