SELECT site_id, a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS n_days,
       CASE WHEN count(DISTINCT a.feature_value) > 1 AND count(DISTINCT b.feature_value) > 1
            THEN corr(a.feature_value, b.feature_value) END AS correlation
FROM complete_day_features a JOIN complete_day_features b USING (site_id, day_no)
WHERE a.feature_no < b.feature_no
GROUP BY ALL
HAVING count(*) >= 3
