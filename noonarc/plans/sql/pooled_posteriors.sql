-- The mean and variance of the pooled model at each day, and along each predictor, which gives a slope. A null site
-- stands for the fleet. Each step conditions on one more training day, and so uses up the first of the covariances.
WITH RECURSIVE features AS (
    SELECT * FROM fleet_fold_features WHERE left_out = -1
), days AS (
    SELECT site_id, day_no, training, n_train, list(scaled ORDER BY feature_no) FILTER (feature_no > 1) AS x,
           max(feature_value) FILTER (feature_no = 1) AS label, max(excess) FILTER (feature_no = 1) AS y
    FROM features
    GROUP BY ALL
), axes AS (
    SELECT DISTINCT unnest([site_id, NULL]) AS site_id, feature_name, false AS training,
           [if(i = feature_no, factor, 0) FOR i IN range(2, 39)] AS x
    FROM features
    WHERE feature_no > 1
), points AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY training DESC) AS position FROM (FROM days UNION ALL BY NAME FROM axes)
), conditioned AS (
    SELECT 10 ^ exponent AS penalty, 1 AS step, own.position, own.y, 0::DOUBLE AS mean,
           list_dot_product(own.x, own.x) * (1 + 10 ^ -exponent) AS variance,
           list(list_dot_product(own.x, other.x) * if(own.site_id = other.site_id, 1 + 10 ^ -exponent, 1)
                ORDER BY other.position) AS covariances
    FROM points own, points other, range(-2, 5) exponents(exponent)
    WHERE other.training
    GROUP BY exponent, own.position, own.x, own.y
    UNION ALL
    SELECT penalty, step + 1, position, y, mean + share * surprise, variance - share * covariances[1],
           [pair[1] - share * pair[2] FOR pair IN list_zip(covariances[2:], taken_covariances[2:])]
    FROM (
        SELECT rest.*, taken.covariances AS taken_covariances, taken.y - taken.mean AS surprise,
               rest.covariances[1] / (taken.variance + 1) AS share
        FROM conditioned rest JOIN conditioned taken USING (penalty, step)
        WHERE taken.position = step AND len(taken.covariances) > 0
    )
), fits AS (
    SELECT penalty, sum((y - mean) ^ 2 / (variance + 1)) AS loss, loss / freedom AS noise_variance,
           freedom * ln(loss) + sum(ln(variance + 1)) AS deviance
    FROM conditioned, (SELECT count(*) - count(DISTINCT site_id) AS freedom FROM days WHERE training)
    WHERE position = step AND len(covariances) > 0
    GROUP BY penalty, freedom
), likeliest AS (
    SELECT penalty, noise_variance FROM fits QUALIFY deviance <= min(deviance) OVER () + 1e-6 ORDER BY 1 DESC LIMIT 1
)
SELECT points.* EXCLUDE (x, position), penalty, noise_variance, mean, variance
FROM conditioned JOIN likeliest USING (penalty) JOIN points USING (position)
WHERE len(covariances) = 0
