SELECT site_id, mid.day_no AS mid_day_no, count(*) AS n_days, sum(near.squared_residual) AS rss,
       sqrt(avg(near.squared_residual)) AS rmse
FROM anomaly_scores mid JOIN anomaly_scores near USING (site_id)
WHERE abs(mid.day_no - near.day_no) <= 7
GROUP BY ALL
