SELECT site_id, channel, day_no, frac, diffuse_var, diffuse
FROM diffuse_samples
WHERE day_no IS NOT NULL AND diffuse IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND diffuse_var <= 0.05
