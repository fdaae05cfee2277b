SELECT site_id, channel, count(*) AS n_curves,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'too_few') AS n_too_few,
       count(*) FILTER (status = 'non_finite') AS n_non_finite,
       count(*) FILTER (status = 'singular') AS n_singular,
       count(*) FILTER (status = 'not_converged') AS n_not_converged,
       median(fit_error * sqrt(n) / amplitude) AS median_relative_rmse
FROM daily_cosine_fit
GROUP BY CUBE (site_id, channel)
HAVING count(*) > 0
