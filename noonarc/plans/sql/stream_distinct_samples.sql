SELECT DISTINCT site_id, day_no, frac, variability
FROM sky_samples
WHERE day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1
