SELECT *, day_no BETWEEN 30 AND 60 AS training
FROM daily_features_long
QUALIFY count(*) OVER (PARTITION BY site_id, day_no) = 38
