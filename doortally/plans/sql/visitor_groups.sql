-- uses: track_spans
WITH RECURSIVE spans AS MATERIALIZED (
    SELECT * FROM track_spans WHERE far_only
), links AS MATERIALIZED (
    SELECT a.session, a.object_id AS member, b.object_id AS companion
    FROM spans a JOIN spans b
        ON a.session = b.session AND abs(a.starts - b.starts) <= 3000000 AND abs(a.ends - b.ends) <= 10000000
), reachable AS (
    SELECT session, object_id, object_id AS member FROM spans
    UNION
    SELECT session, object_id, companion FROM reachable JOIN links USING (session, member)
), parties AS (
    SELECT session, object_id, min(member) AS party_id, count(*) AS party_size FROM reachable GROUP BY ALL
)
SELECT track.*, party_id, party_size, make_timestamp(min(starts) OVER (PARTITION BY session, party_id)) AS party_start
FROM spans JOIN parties USING (session, object_id)
