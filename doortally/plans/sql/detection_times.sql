-- All detections with their time text read as a wall time, an offset and an instant in microseconds.
WITH parts AS (
    SELECT *,
        regexp_extract(
            recording_time, '^(\d{4}-\d\d-\d\d[ T](\d\d):\d\d:(\d\d)(?:\.\d{1,6})?)(?: ?(Z|([+-])(\d\d):?([0-5]\d)))?$',
            ['wall', 'hour', 'second', 'suffix', 'sign', 'hours', 'minutes']
        ) AS t
    FROM detections
), offsets AS (
    SELECT *,
        if(t.sign = '-', -1, 1)
            * coalesce(try_cast(t.hours AS INT) * 60 + try_cast(t.minutes AS INT), 0) AS offset_minutes
    FROM parts
)
SELECT * EXCLUDE (t, offset_minutes),
    CASE WHEN t.wall >= '0001' AND t.hour < '24' AND t.second < '60' AND abs(offset_minutes) <= 18 * 60 THEN
        try_cast(t.wall AS TIMESTAMP)
    END AS seen_at,
    epoch_us(seen_at - to_minutes(offset_minutes)) AS recorded_us,
    CASE
        WHEN seen_at IS NULL THEN 'unreadable'
        WHEN t.suffix = '' THEN 'none'
        WHEN offset_minutes = 0 THEN '+00:00'
        ELSE t.sign || t.hours || ':' || t.minutes
    END AS clock
FROM offsets
