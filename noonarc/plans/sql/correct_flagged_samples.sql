WITH factors AS (
    SELECT site_id, day_no, prediction / label AS quotient
    FROM anomaly_scores JOIN flag_anomalous_days USING (site_id, day_no)
    WHERE flagged AND prediction / label BETWEEN 0.5 AND 2
)
SELECT site_id, day_no, frac, diffuse, coalesce(quotient, 1) AS factor,
       if(isfinite(diffuse) AND diffuse != -9999, diffuse * factor, diffuse) AS corrected
FROM diffuse_samples LEFT JOIN factors USING (site_id, day_no)
WHERE channel = 1
