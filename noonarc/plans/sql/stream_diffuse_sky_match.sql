WITH quarters AS (
    SELECT site_id, day_no, floor(frac * 96) AS slot, bool_or(variability >= 1) AS cloudy
    FROM sky_samples
    WHERE isfinite(frac) AND frac BETWEEN 0 AND 1 AND isfinite(variability) AND variability >= 0
    GROUP BY ALL
)
SELECT site_id, day_no, channel, count(*) FILTER (NOT cloudy) AS n_clear, count(*) FILTER (cloudy) AS n_cloudy,
       count(*) FILTER (cloudy IS NULL) AS n_unmatched
FROM (SELECT *, floor(frac * 96) AS slot FROM screen_sunny_diffuse) LEFT JOIN quarters USING (site_id, day_no, slot)
GROUP BY ALL
