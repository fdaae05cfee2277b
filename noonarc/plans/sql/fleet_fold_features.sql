-- The features, centred per site and scaled for the fleet, once without each training day. Fold -1 leaves none out.
WITH folds AS (
    SELECT day_no AS left_out FROM complete_day_features WHERE training UNION SELECT -1
), centred AS (
    SELECT *, count(*) FILTER (trains) OVER own AS n_train,
           feature_value - avg(feature_value) FILTER (trains) OVER own AS excess
    FROM (SELECT *, training AND day_no != left_out AS trains FROM complete_day_features, folds)
    WHERE training OR left_out = -1
    WINDOW own AS (PARTITION BY left_out, site_id, feature_no)
    QUALIFY n_train > 0
)
SELECT *, CASE WHEN feature_no = 1 THEN 1 WHEN deviation > 1e-12 THEN 1 / deviation ELSE 0 END AS factor,
       excess * factor AS scaled
FROM (SELECT *, stddev_pop(excess) FILTER (trains) OVER (PARTITION BY left_out, feature_no) AS deviation FROM centred)
