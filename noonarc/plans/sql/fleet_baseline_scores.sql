SELECT site_id, day_no, label, prediction, (prediction - label) ^ 2 AS squared_residual
FROM fleet_fold_predictions
WHERE NOT training
