SELECT site_id, day_no, 4 * channel + unnest([-3, -2, -1, 0]) AS feature_no,
       unnest(['amplitude_', 'omega_', 'phase_', 'fit_error_']) || channel AS feature_name,
       unnest([amplitude, omega, phase, fit_error]) AS feature_value
FROM daily_cosine_fit
WHERE status = 'ok' AND channel BETWEEN 1 AND 6
UNION ALL
SELECT site_id, day_no, 2 * channel + unnest([23, 24]), unnest(['ratio_mean_', 'ratio_std_']) || channel,
       unnest([ratio_mean, ratio_std])
FROM ratio_daily_summary
WHERE ratio_mean IS NOT NULL AND channel BETWEEN 1 AND 6
UNION ALL
SELECT site_id, day_no, unnest([37, 38]), unnest(['sky_mean', 'sky_std']), unnest([sky_mean, sky_std])
FROM sky_daily_summary
WHERE sky_mean IS NOT NULL
