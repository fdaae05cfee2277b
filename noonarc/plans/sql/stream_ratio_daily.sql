SELECT site_id, day_no, channel, count(*) AS n, count(*) >= 1000 AS covered,
       CASE WHEN bool_and(isfinite(ratio)) THEN avg(ratio) END AS ratio_mean,
       CASE WHEN bool_and(isfinite(ratio)) THEN stddev_pop(ratio) FILTER (isfinite(ratio)) END AS ratio_std
FROM screen_stable_ratio
GROUP BY site_id, day_no, channel
