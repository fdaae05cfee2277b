SELECT *
FROM anomaly_scores
JOIN (SELECT site_id, day_no, strftime(max(received_at), '%Y-%m') AS last_month FROM all_samples GROUP BY ALL)
USING (site_id, day_no)
