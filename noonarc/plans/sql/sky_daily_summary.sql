SELECT site_id, day_no, count(*) AS n,
       CASE WHEN bool_and(isfinite(variability)) THEN avg(variability) END AS sky_mean,
       CASE WHEN bool_and(isfinite(variability))
            THEN stddev_pop(variability) FILTER (isfinite(variability)) END AS sky_std
FROM screen_clear_sky
GROUP BY site_id, day_no
HAVING count(*) >= 1000
