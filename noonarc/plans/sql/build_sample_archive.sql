SELECT family, day_no, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       count(*) FILTER (isfinite(reading)) AS n_finite,
       min(reading) FILTER (isfinite(reading)) AS min_reading, max(reading) FILTER (isfinite(reading)) AS max_reading
FROM all_samples
GROUP BY ALL
