-- uses: stays_by_policy, pair_fifo_pooled
WITH zones AS (
    SELECT client_id, zone_id, unnest(['fifo', 'pooled', 'lifo', 'latest', 'earliest']) AS policy, count(*) AS entries
    FROM usable_crossings
    WHERE activity = 'in'
    GROUP BY client_id, zone_id
), stays AS (
    SELECT client_id, zone_id, policy, dwell_us FROM stays_by_policy
    UNION ALL
    SELECT client_id, zone_id, 'pooled', dwell_us FROM pair_fifo_pooled
)
SELECT client_id, zone_id, policy, entries, count(dwell_us) AS pairs,
    ((2 * sum(dwell_us) + pairs) // (2 * pairs))::BIGINT AS avg_dwell_us, max(dwell_us) AS max_dwell_us
FROM zones LEFT JOIN stays USING (client_id, zone_id, policy)
GROUP BY client_id, zone_id, policy, entries
