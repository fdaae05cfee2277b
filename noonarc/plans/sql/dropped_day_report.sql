SELECT * EXCLUDE (sampled),
       CASE WHEN NOT sampled THEN 'no_samples' WHEN n_fits < 6 THEN 'missing_fit'
            WHEN n_ratios < 6 THEN 'missing_ratio' WHEN NOT has_sky THEN 'missing_sky'
            ELSE 'complete' END AS outcome
FROM (
    SELECT site_id, day_no, bool_or(fact = 'sampled') AS sampled, bool_or(fact = 'listed') AS listed,
           count(*) FILTER (fact LIKE 'amplitude%') AS n_fits, count(*) FILTER (fact LIKE 'ratio_mean%') AS n_ratios,
           bool_or(fact = 'sky_mean') AS has_sky
    FROM (
        SELECT site_id, day_no, 'listed' AS fact FROM calendar_days
        UNION SELECT site_id, day_no, 'sampled' FROM all_samples
        UNION SELECT site_id, day_no, feature_name FROM daily_features_long
    )
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
