WITH trained AS (
    SELECT site_id, feature_name, avg(feature_value) AS train_mean, stddev_pop(feature_value) AS train_std,
           min(feature_value) AS low, max(feature_value) AS high
    FROM complete_day_features
    WHERE training
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT site_id, feature_name, train_mean, train_std, avg(feature_value) AS test_mean,
       CASE WHEN low < high THEN (test_mean - train_mean) / train_std END AS shift,
       count(*) FILTER (feature_value NOT BETWEEN low AND high) AS n_outside
FROM complete_day_features JOIN trained USING (site_id, feature_name)
WHERE NOT training
GROUP BY site_id, feature_name, train_mean, train_std, low, high
