WITH taken AS (
    SELECT site_id, channel, day_no, floor(frac * 86400 + 0.5)::BIGINT AS s, diffuse
    FROM diffuse_samples
    WHERE day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1 AND isfinite(diffuse) AND diffuse != -9999
), centres AS (
    SELECT DISTINCT site_id, channel, day_no, s AS second_no FROM taken WHERE s BETWEEN 25920 AND 60480
)
SELECT site_id, channel, day_no, second_no, count(*) AS n, avg(diffuse) AS moving_mean,
       CASE WHEN count(*) >= 3 AND avg(diffuse) > 0 THEN stddev_pop(diffuse) / avg(diffuse) END AS moving_variability
FROM centres JOIN taken USING (site_id, channel, day_no)
WHERE abs(s - second_no) <= 900
GROUP BY ALL
