WITH seconds AS (
    SELECT site_id, day_no, floor(frac * 86400 + 0.5)::BIGINT AS s, max(variability) AS variability
    FROM sky_samples
    WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND NOT isnan(variability)
    GROUP BY ALL
), steps AS (
    SELECT *, s - lag(s) OVER (PARTITION BY site_id, day_no ORDER BY s) AS step FROM seconds
), spells AS (
    SELECT *, count(*) FILTER (variability >= 1 OR step > 900) OVER (PARTITION BY site_id, day_no ORDER BY s) AS spell
    FROM steps
)
SELECT site_id, day_no, min(s) AS from_second, max(s) AS to_second, count(*) AS n_seconds,
       max(variability) AS max_variability
FROM spells
WHERE variability < 1
GROUP BY site_id, day_no, spell
HAVING max(s) - min(s) >= 3600
