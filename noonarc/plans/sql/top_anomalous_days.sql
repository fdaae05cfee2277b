SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY squared_residual DESC, day_no))::INT AS place,
       day_no, label, prediction, squared_residual
FROM anomaly_scores
QUALIFY place <= 5
