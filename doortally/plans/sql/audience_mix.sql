-- uses: demographic_tracks
SELECT *, tracks / sum(tracks) OVER (PARTITION BY client_id, zone_id, week_start) AS share,
    sum(tracks) OVER (PARTITION BY client_id, week_start, gender, age_band)
        / sum(tracks) OVER (PARTITION BY client_id, week_start) AS client_share
FROM (
    SELECT client_id, zone_id, date_trunc('week', date)::DATE AS week_start, gender,
        if(age BETWEEN 0 AND 99, age // 10 * 10, NULL) AS age_band, count(*) AS tracks
    FROM demographic_tracks
    WHERE date IS NOT NULL
    GROUP BY ALL
)
