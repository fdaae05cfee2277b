WITH errors AS (
    SELECT *, abs(prediction / label - 1) AS relative_error FROM fleet_fold_predictions
), tested AS (
    SELECT site_id, day_no, relative_error, count(*) FILTER (training) OVER () AS n_calibration,
           (count(*) FILTER (training) OVER (ORDER BY relative_error DESC) + 1) / (n_calibration + 1) AS p_value
    FROM errors
    QUALIFY NOT training
)
SELECT * EXCLUDE (share), min(p_value / share) OVER (ORDER BY p_value DESC) AS q_value,
       round(q_value, 9) <= 0.1 AS alarm
FROM (SELECT *, cume_dist() OVER (ORDER BY p_value) AS share FROM tested)
