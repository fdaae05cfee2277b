SELECT 'diffuse' AS family, site_id, channel, day_no, frac, diffuse AS reading, diffuse_var AS variability, received_at
FROM diffuse_samples
UNION ALL
SELECT 'ratio', site_id, channel, day_no, frac, ratio, ratio_var, received_at FROM ratio_samples
UNION ALL
SELECT 'sky', site_id, 0, day_no, frac, variability, variability, received_at FROM sky_samples
