SELECT site_id, day_no, frac, variability
FROM sky_samples
WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND variability < 1
