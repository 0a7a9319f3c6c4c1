-- uses: valid_frames
WITH RECURSIVE frames AS MATERIALIZED (
    SELECT track, epoch_us(seen_at) AS us, us - lag(us) OVER (PARTITION BY track ORDER BY us) > 300000000 AS is_return,
        dense_rank() OVER (ORDER BY track.client_id, track.zone_id, track.device_id, track.session_id) AS session
    FROM valid_frames
    WHERE camera_type = 'far' AND seen_at IS NOT NULL
), appearances AS MATERIALIZED (
    SELECT row_number() OVER () AS node, session, track, min(us) AS starts, max(us) AS ends
    FROM (SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY track ORDER BY us) AS part FROM frames)
    GROUP BY session, track, part
), links AS MATERIALIZED (
    SELECT a.node AS earlier, b.node AS later
    FROM appearances a JOIN appearances b ON a.session = b.session AND b.starts - a.ends BETWEEN 1 AND 2000000
    QUALIFY row_number() OVER (PARTITION BY a.node ORDER BY b.starts, b.track.object_id) = 1
        AND row_number() OVER (PARTITION BY b.node ORDER BY a.ends DESC, a.track.object_id) = 1
), chains AS (
    SELECT node, node AS head FROM appearances ANTI JOIN links ON later = node
    UNION ALL
    SELECT later, head FROM chains JOIN links ON earlier = node
), spans AS (
    SELECT 'track' AS kind, track, min(us) AS starts, max(us) - min(us) AS us FROM frames GROUP BY track
    UNION ALL
    SELECT 'appearance', track, starts, ends - starts FROM appearances
    UNION ALL
    SELECT 'visit', any_value(track), min(starts), max(ends) - min(starts)
    FROM appearances JOIN chains USING (node)
    GROUP BY head
)
SELECT make_timestamp(starts)::DATE AS date, track.client_id, c.name AS client_name, track.zone_id, zone_name,
    count(*) FILTER (kind = 'track') AS tracks,
    count(*) FILTER (kind = 'appearance') AS appearances,
    count(*) FILTER (kind = 'visit') AS visits,
    ((2 * sum(us) FILTER (kind = 'track') + tracks) // (2 * tracks))::BIGINT AS track_avg_dwell_us,
    ((2 * sum(us) FILTER (kind = 'visit') + visits) // (2 * visits))::BIGINT AS visit_avg_dwell_us
FROM spans
LEFT JOIN master_client c ON c.id = track.client_id
LEFT JOIN master_zone z ON z.id = track.zone_id
GROUP BY 1, 2, 3, 4, 5
