-- Each day under a fleet baseline that has not seen it. Gram-Schmidt over the predictors gives the directions in which
-- the labels can be fitted, and so one equation for each. Gram-Schmidt over those gives their shortest solution.
WITH RECURSIVE series AS (
    SELECT left_out, feature_no, list(scaled ORDER BY site_id, day_no) AS v
    FROM fleet_fold_features
    WHERE trains
    GROUP BY ALL
), directions AS (
    SELECT left_out, 2 AS step, feature_no, v FROM series WHERE feature_no > 1
    UNION ALL
    SELECT left_out, step + 1, feature_no, [v[i] - share * taken_v[i] FOR i IN range(1, len(v) + 1)]
    FROM (
        SELECT rest.*, taken.v AS taken_v, list_dot_product(taken.v, taken.v) AS length,
               if(length > 1e-14, list_dot_product(rest.v, taken.v) / length, 0) AS share
        FROM directions rest JOIN directions taken USING (left_out, step)
        WHERE taken.feature_no = step AND rest.feature_no > step
    )
), elimination AS (
    SELECT left_out, 1 AS step, row_number() OVER (PARTITION BY left_out ORDER BY d.feature_no) AS position,
           list(list_dot_product(d.v, s.v) / length ORDER BY s.feature_no) FILTER (s.feature_no > 1) AS x,
           max(list_dot_product(d.v, s.v) / length) FILTER (s.feature_no = 1) AS y
    FROM (SELECT *, sqrt(list_dot_product(v, v)) AS length FROM directions WHERE feature_no = step) d
    JOIN series s USING (left_out)
    WHERE length > 1e-7
    GROUP BY left_out, d.feature_no
    UNION ALL
    SELECT left_out, step + 1, position, [x[i] - share * taken_x[i] FOR i IN range(1, 38)], y - share * taken_y
    FROM (
        SELECT rest.*, taken.x AS taken_x, taken.y AS taken_y,
               list_dot_product(rest.x, taken.x) / list_dot_product(taken.x, taken.x) AS share
        FROM elimination rest JOIN elimination taken USING (left_out, step)
        WHERE taken.position = step AND rest.position > step
    )
), slopes AS (
    SELECT left_out, feature_no, sum(y * x[feature_no - 1] / list_dot_product(x, x)) AS slope
    FROM elimination, range(2, 39) features(feature_no)
    WHERE position = step
    GROUP BY ALL
)
SELECT site_id, day_no, training, max(feature_value) FILTER (feature_no = 1) AS label,
       sum(if(feature_no = 1, feature_value - excess, slope * scaled)) AS prediction
FROM fleet_fold_features LEFT JOIN slopes USING (left_out, feature_no)
WHERE NOT trains
GROUP BY ALL
