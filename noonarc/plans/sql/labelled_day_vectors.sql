SELECT site_id, day_no, row_number() OVER (PARTITION BY site_id ORDER BY day_no) AS day_rank,
       if(training, 'train', 'test') AS split_name,
       max(feature_value) FILTER (feature_no = 1) AS label,
       list(feature_value ORDER BY feature_no) FILTER (feature_no > 1) AS predictors
FROM complete_day_features
GROUP BY site_id, day_no, training
