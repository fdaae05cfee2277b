SELECT * FROM anomaly_scores
