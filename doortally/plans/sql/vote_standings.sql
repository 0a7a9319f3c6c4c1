-- uses: voting_units
-- Every label of every vote with its count, spread and place. The spread really repeats each confidence m times.
WITH tallies AS (
    SELECT scope, track, part, attribute, label, count(*) AS sightings,
        list(confidence ORDER BY confidence) AS confidences
    FROM (SELECT *, unnest(['gender', 'emotion']) AS attribute, unnest([gender, emotion]) AS label FROM voting_units)
    GROUP BY ALL
), votes AS (
    SELECT scope, track, part, attribute, count(*) AS m, max(sightings) AS top_votes, list(sightings) AS counts
    FROM tallies
    WHERE label IS NOT NULL AND sightings >= 2
    GROUP BY ALL
), scored AS (
    SELECT scope, track, part, attribute, label, sightings,
        coalesce(label IS NOT NULL AND sightings = top_votes, false) AS is_leader,
        coalesce(len([n FOR n IN counts IF n = top_votes]), 0) AS leaders,
        CASE WHEN leaders > 1 THEN round(list_stddev_samp(repeat(confidences, m)), 12) END AS spread,
        md5(track.session_id || '|' || track.object_id || coalesce('|' || label, '')) AS lot
    FROM tallies LEFT JOIN votes USING (scope, track, part, attribute)
)
SELECT *,
    CASE WHEN leaders = 1 THEN 'mode' WHEN count(spread) OVER vote > 0 THEN 'spread' ELSE 'any' END AS rule,
    row_number() OVER (vote ORDER BY leaders = 1 AND is_leader DESC, spread NULLS LAST, lot) = 1 AS wins
FROM scored
WINDOW vote AS (PARTITION BY scope, track, part, attribute)
