SELECT site_id, day_no, count(on_time) AS n_on_time, count(*) - count(on_time) AS n_late,
       CASE WHEN n_on_time >= 1000 AND bool_and(isfinite(on_time)) THEN avg(on_time) END AS sky_mean,
       CASE WHEN sky_mean IS NOT NULL THEN stddev_pop(on_time) FILTER (isfinite(on_time)) END AS sky_std
FROM (
    SELECT *, CASE WHEN received_at::DATE - DATE '2024-12-31' <= day_no + 2 THEN variability END AS on_time
    FROM sky_samples
    WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND variability < 1
)
GROUP BY site_id, day_no
