-- With fewer days than predictors, the shortest exact solution lies in the span of the training days.
-- Gram-Schmidt takes one day at a time out of the others and adds its share to the slopes.
WITH RECURSIVE scales AS (
    SELECT site_id, feature_no, feature_name, count(*) AS n_train, avg(feature_value) AS mean,
           if(min(feature_value) < max(feature_value), 1 / stddev_pop(feature_value), 0) AS factor
    FROM complete_day_features
    WHERE training
    GROUP BY ALL
    HAVING count(*) >= 2
), elimination AS (
    SELECT site_id, 1 AS step, row_number() OVER (PARTITION BY site_id ORDER BY day_no) AS position,
           list((feature_value - mean) * factor ORDER BY feature_no) FILTER (feature_no > 1) AS x,
           max(feature_value - mean) FILTER (feature_no = 1) AS y
    FROM complete_day_features JOIN scales USING (site_id, feature_no)
    WHERE training
    GROUP BY site_id, day_no
    UNION ALL
    SELECT site_id, step + 1, position, [x[i] - share * taken_x[i] FOR i IN range(1, 38)], y - share * taken_y
    FROM (
        SELECT rest.*, taken.x AS taken_x, taken.y AS taken_y,
               list_dot_product(rest.x, taken.x) / greatest(list_dot_product(taken.x, taken.x), 1e-14) AS share
        FROM elimination rest JOIN elimination taken USING (site_id, step)
        WHERE taken.position = step AND rest.position > step
    )
), slopes AS (
    SELECT site_id, feature_no, feature_name, n_train, mean,
           factor * coalesce(sum(y * x[feature_no - 1] / length) FILTER (length > 1e-14), 0) AS coefficient
    FROM scales JOIN (SELECT *, list_dot_product(x, x) AS length FROM elimination WHERE position = step) USING (site_id)
    GROUP BY site_id, feature_no, feature_name, n_train, mean, factor
)
SELECT site_id, feature_name AS term, coefficient, n_train FROM slopes WHERE feature_no > 1
UNION ALL
SELECT site_id, 'intercept', sum(if(feature_no = 1, mean, -coefficient * mean)), n_train FROM slopes GROUP BY ALL
