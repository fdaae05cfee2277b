SELECT site_id, day_no, max(feature_value) FILTER (feature_no = 1) AS label,
       sum(coefficient * if(feature_no = 1, 1, feature_value)) AS prediction,
       (prediction - label) ^ 2 AS squared_residual
FROM (SELECT *, if(feature_no = 1, 'intercept', feature_name) AS term FROM complete_day_features WHERE NOT training)
JOIN baseline_coefficients USING (site_id, term)
GROUP BY site_id, day_no
