SELECT site_id, channel, day_no, time_slice, part, count(*) AS n,
       list(frac ORDER BY frac, diffuse) AS fracs, list(diffuse ORDER BY frac, diffuse) AS readings
FROM (
    SELECT *, floor(frac * 24)::INT AS time_slice,
           (row_number() OVER (PARTITION BY site_id, channel, day_no, time_slice ORDER BY frac, diffuse) - 1) // 10000
               AS part
    FROM screen_sunny_diffuse
)
GROUP BY ALL
