WITH diffuse AS (
    SELECT *, floor(frac * 86400 + 0.5) AS s FROM screen_sunny_diffuse WHERE isfinite(diffuse) AND diffuse != -9999
), ratios AS (
    SELECT site_id, day_no, channel, floor(frac * 86400 + 0.5) AS s, avg(ratio) AS ratio
    FROM screen_stable_ratio
    WHERE isfinite(ratio) AND ratio != -9999
    GROUP BY ALL
), paired AS (
    SELECT site_id, day_no, channel, d.diffuse, CASE WHEN d.s - r.s <= 60 THEN d.diffuse * ratio END AS direct
    FROM diffuse d ASOF LEFT JOIN ratios r USING (site_id, day_no, channel, s)
)
SELECT site_id, day_no, channel, count(*) AS n, count(direct) AS n_matched,
       avg(direct) AS direct_mean, avg(direct + diffuse) AS total_mean
FROM paired
GROUP BY ALL
