SELECT site_id, day_no, from_second, count(*) AS n, avg((variability < 1)::INT) AS clear_share,
       avg(variability) AS mean_variability
FROM sky_samples JOIN (SELECT unnest(range(0, 82801, 1800)) AS from_second)
  ON floor(frac * 86400 + 0.5) BETWEEN from_second AND from_second + 3599
WHERE day_no IS NOT NULL AND frac >= 0 AND frac < 1 AND isfinite(variability) AND variability >= 0
GROUP BY ALL
