WITH days AS (
    SELECT *, EXISTS (
        SELECT 1 FROM fault_reports r
        WHERE r.site_id = s.site_id AND coalesce(r.channel, 1) = 1
          AND s.day_no BETWEEN first_day_no AND coalesce(last_day_no, s.day_no)) AS faulty
    FROM anomaly_scores s JOIN flag_anomalous_days USING (site_id, day_no)
), areas AS (
    SELECT site_id, avg((1 + sign(bad.squared_residual - good.squared_residual)) / 2) AS auc
    FROM days bad JOIN days good USING (site_id)
    WHERE bad.faulty AND NOT good.faulty
    GROUP BY site_id
)
SELECT site_id, count(*) AS n_days, count(*) FILTER (faulty) AS n_faulty, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (faulty AND flagged) AS n_caught, auc
FROM days LEFT JOIN areas USING (site_id)
GROUP BY site_id, auc
