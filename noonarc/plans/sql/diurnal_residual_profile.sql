SELECT site_id, channel, floor(frac * 48)::INT AS half_hour, count(*) AS n, count(DISTINCT day_no) AS n_days,
       avg(100 * residual / amplitude) AS mean_percent, sqrt(avg((100 * residual / amplitude) ^ 2)) AS rms_percent
FROM sample_fit_residuals JOIN daily_cosine_fit USING (site_id, day_no, channel)
GROUP BY ALL
