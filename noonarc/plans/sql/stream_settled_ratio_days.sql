WITH steady AS (
    SELECT *, received_at::DATE - DATE '2024-12-31' AS arrival_day, arrival_day - day_no BETWEEN 0 AND 2 AS on_time,
           if(isfinite(ratio), ratio, NULL) AS finite
    FROM ratio_samples
    WHERE day_no IS NOT NULL AND ratio IS NOT NULL AND frac BETWEEN 0.3 AND 0.7 AND ratio_var <= 0.05
)
SELECT site_id, day_no, channel, count(*) FILTER (on_time) AS n_on_time,
       count(*) FILTER (arrival_day > day_no + 2) AS n_late, count(*) FILTER (arrival_day < day_no) AS n_early,
       if(count(finite) FILTER (on_time) = n_on_time, avg(finite) FILTER (on_time), NULL) AS ratio_mean,
       if(count(finite) FILTER (on_time) = n_on_time, stddev_pop(finite) FILTER (on_time), NULL) AS ratio_std,
       if(count(finite) = count(*), avg(finite), NULL) AS revised_mean,
       if(count(finite) = count(*), stddev_pop(finite), NULL) AS revised_std
FROM steady
WHERE NOT on_time OR day_no + 2 < (SELECT max(arrival_day) FROM steady)
GROUP BY site_id, day_no, channel
