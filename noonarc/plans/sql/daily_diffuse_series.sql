SELECT site_id, channel, day_no, row_number() OVER (PARTITION BY site_id, channel ORDER BY day_no) AS day_rank,
       count(*) AS n, list(frac ORDER BY frac, diffuse) AS fracs, list(diffuse ORDER BY frac, diffuse) AS readings
FROM screen_sunny_diffuse
GROUP BY site_id, channel, day_no
