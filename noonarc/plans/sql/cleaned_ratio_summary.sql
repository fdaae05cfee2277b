SELECT site_id, day_no, channel, count(*) AS n, avg(ratio) AS ratio_mean, stddev_pop(ratio) AS ratio_std
FROM (
    SELECT *
    FROM ratio_samples
    WHERE day_no IS NOT NULL AND frac BETWEEN 0.3 AND 0.7
    QUALIFY row_number() OVER (
        PARTITION BY site_id, channel, day_no, frac
        ORDER BY received_at DESC, ratio DESC NULLS LAST, ratio_var DESC NULLS LAST) = 1
)
WHERE isfinite(ratio) AND ratio != -9999 AND ratio_var BETWEEN 0 AND 0.05
GROUP BY ALL
HAVING count(*) >= 1000
