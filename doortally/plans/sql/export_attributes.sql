-- Every attribute of every well-formed item, read as text, as an instant and as a number.
WITH attributes AS (
    SELECT line_no, name,
        CASE
            WHEN json_type(item -> name -> 'S') = 'VARCHAR' THEN item -> name ->> 'S'
            WHEN json_type(item -> name -> 'N') = 'VARCHAR' THEN item -> name ->> 'N'
        END AS text
    FROM (
        SELECT line_no, item, unnest(json_keys(item)) AS name
        FROM (SELECT line_no, CASE WHEN json_valid(payload) THEN payload -> 'Item' END AS item FROM feed_export)
    )
), parts AS (
    SELECT *,
        regexp_extract(
            text, '^(\d{4}-\d\d-\d\d[ T](\d\d):\d\d:(\d\d)(?:\.\d{1,6})?)(?: ?(?:Z|([+-])(\d\d):?([0-5]\d)))?$',
            ['wall', 'hour', 'second', 'sign', 'hours', 'minutes']
        ) AS t
    FROM attributes
), readings AS (
    SELECT *,
        coalesce(try_cast(t.hours AS INT) * 60 + try_cast(t.minutes AS INT), 0) AS offset_minutes,
        CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN text END AS number
    FROM parts
)
SELECT line_no, name, text,
    CASE WHEN t.wall >= '0001' AND t.hour < '24' AND t.second < '60' AND offset_minutes <= 18 * 60 THEN
        make_timestamptz(epoch_us(try_cast(t.wall AS TIMESTAMP) - to_minutes(if(t.sign = '-', -1, 1) * offset_minutes)))
    END AS instant,
    try_cast(split_part(number, '.', 1) AS BIGINT) AS whole,
    CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN number::DOUBLE END AS real_number
FROM readings
