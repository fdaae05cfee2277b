WITH moments AS (
    SELECT DISTINCT family, site_id, day_no, floor(frac * 86400 + 0.5)::INTEGER AS second_no
    FROM all_samples
    WHERE day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1
      AND NOT isnan(variability) AND if(family = 'sky', variability >= 1, variability > 0.05)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, family) AS n_cloudy FROM moments WHERE family != 'sky'
), matches AS (
    SELECT site_id, own.family, n_cloudy, own.second_no - sky.second_no AS lag_seconds, count(*) AS n_matched
    FROM counted own JOIN moments sky USING (site_id, day_no)
    WHERE sky.family = 'sky' AND abs(own.second_no - sky.second_no) <= 300
    GROUP BY ALL
)
SELECT *
FROM matches
QUALIFY row_number() OVER (PARTITION BY site_id, family ORDER BY n_matched DESC, abs(lag_seconds), lag_seconds DESC) = 1
