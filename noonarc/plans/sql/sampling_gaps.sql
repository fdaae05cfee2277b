WITH seconds AS (
    SELECT DISTINCT site_id, day_no, unnest([floor(frac * 86400 + 0.5)::BIGINT, 25920, 60480]) AS from_second
    FROM sky_samples
    WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7
)
SELECT *, to_second - from_second AS gap_seconds
FROM (SELECT *, lead(from_second) OVER (PARTITION BY site_id, day_no ORDER BY from_second) AS to_second FROM seconds)
WHERE gap_seconds > 900
