WITH choices AS (
    SELECT max_var, unnest([50, 500, 1000, 1100]::BIGINT[]) AS min_samples
    FROM (SELECT unnest([0.02, 0.03, 0.05, 0.1, 0.2]::DOUBLE[]) AS max_var)
), qualified AS (
    SELECT max_var, min_samples, site_id, day_no, channel, count(*) AS n
    FROM ratio_samples JOIN choices ON ratio_var <= max_var
    WHERE day_no IS NOT NULL AND ratio IS NOT NULL AND frac BETWEEN 0.3 AND 0.7
    GROUP BY max_var, min_samples, site_id, day_no, channel
    HAVING count(*) >= min_samples
), days AS (
    SELECT max_var, min_samples, site_id, day_no, count(*) AS channels, sum(n) AS n,
           count(*) FILTER (channel BETWEEN 1 AND 6) = 6 AS is_full
    FROM qualified
    GROUP BY ALL
)
SELECT max_var, min_samples, coalesce(sum(channels), 0)::BIGINT AS n_channel_days,
       coalesce(sum(n), 0)::BIGINT AS n_samples, count(*) FILTER (is_full) AS n_full_days
FROM choices LEFT JOIN days USING (max_var, min_samples)
GROUP BY ALL
