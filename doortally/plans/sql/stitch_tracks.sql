-- uses: track_spans
WITH RECURSIVE spans AS MATERIALIZED (
    SELECT * FROM track_spans WHERE NOT far_only
), links AS MATERIALIZED (
    SELECT a.session, a.object_id AS earlier, b.object_id AS later
    FROM spans a JOIN spans b ON a.session = b.session AND b.starts - a.ends BETWEEN 1 AND 2000000
    QUALIFY row_number() OVER (PARTITION BY a.session, a.object_id ORDER BY b.starts, b.object_id) = 1
        AND row_number() OVER (PARTITION BY a.session, b.object_id ORDER BY a.ends DESC, a.object_id) = 1
), chains AS (
    SELECT session, object_id, object_id AS chain_id, 1 AS position
    FROM spans s ANTI JOIN links l ON l.session = s.session AND l.later = s.object_id
    UNION ALL
    SELECT c.session, later, chain_id, position + 1
    FROM chains c JOIN links l ON l.session = c.session AND earlier = object_id
)
SELECT track.*, chain_id, position, (count(*) OVER chain)::INT AS chain_length,
    max(ends) OVER chain - min(starts) OVER chain AS chain_duration_us
FROM spans JOIN chains USING (session, object_id)
WINDOW chain AS (PARTITION BY session, chain_id)
