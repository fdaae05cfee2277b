SELECT site_id, channel, day_no, frac, ratio, ratio_var
FROM ratio_samples
WHERE day_no IS NOT NULL AND ratio IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND ratio_var <= 0.05
