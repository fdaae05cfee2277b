WITH centred AS (
    SELECT *, feature_name AS term,
           feature_value - avg(feature_value) FILTER (training) OVER (PARTITION BY site_id, feature_no) AS excess
    FROM complete_day_features
)
SELECT site_id, day_no,
       (row_number() OVER (
           PARTITION BY site_id, day_no ORDER BY abs(coefficient * excess) DESC, feature_no))::INT AS place,
       feature_name, feature_value, coefficient * excess AS contribution
FROM centred JOIN baseline_coefficients USING (site_id, term)
WHERE NOT training
QUALIFY place <= 3
