SELECT site_id, day_no, training AS is_training, label, label - (y - mean) / shown AS prediction,
       seen_leverage / shown AS leverage, sqrt(noise_variance * (1 + leverage)) AS std_error,
       (label - prediction) / nullif(std_error, 0) AS z_score
FROM (
    SELECT *, 1 / n_train + variance AS seen_leverage, if(training, 1 - seen_leverage, 1) AS shown
    FROM pooled_posteriors
    WHERE day_no IS NOT NULL AND (NOT training OR n_train > 1)
)
