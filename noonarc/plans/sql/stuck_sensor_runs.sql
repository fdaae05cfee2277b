WITH instants AS (
    SELECT site_id, channel, day_no, frac, max(diffuse) AS diffuse
    FROM diffuse_samples
    WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND isfinite(diffuse) AND diffuse != -9999
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, channel, day_no ORDER BY frac)
              - row_number() OVER (PARTITION BY site_id, channel, day_no, diffuse ORDER BY frac) AS run
    FROM instants
)
SELECT site_id, channel, day_no, min(frac) AS from_frac, max(frac) AS to_frac, count(*) AS n_instants, diffuse
FROM runs
GROUP BY site_id, channel, day_no, diffuse, run
HAVING count(*) >= 5 AND max(frac) - min(frac) >= 0.02
