SELECT site_id, day_no, penalty, pooled.label, pooled.label - y + mean AS prediction,
       (mean - y) ^ 2 AS squared_residual, fleet.squared_residual AS fleet_score, alone.squared_residual AS site_score
FROM pooled_posteriors pooled
JOIN fleet_baseline_scores fleet USING (site_id, day_no)
LEFT JOIN anomaly_scores alone USING (site_id, day_no)
