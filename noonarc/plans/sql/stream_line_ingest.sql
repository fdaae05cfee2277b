SELECT site_id, family, count(day_no) AS n_loaded, count(reason) AS n_quarantined, count(DISTINCT day_no) AS n_days
FROM classified_lines
GROUP BY ALL
