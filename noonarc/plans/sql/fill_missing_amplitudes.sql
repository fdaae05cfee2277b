WITH logs AS (
    SELECT site_id, day_no, channel, ln(amplitude) AS y,
           count(*) OVER same_day AS n_channels, sum(ln(amplitude)) OVER same_day AS total
    FROM daily_cosine_fit
    WHERE status = 'ok' AND channel BETWEEN 1 AND 6
    WINDOW same_day AS (PARTITION BY site_id, day_no)
), lines AS (
    SELECT site_id, channel, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           if(min(x) < max(x), regr_slope(y, x), 0) AS slope
    FROM (SELECT *, (total - y) / 5 AS x FROM logs WHERE n_channels = 6)
    GROUP BY ALL
), gaps AS (
    SELECT site_id, day_no, (21 - sum(channel))::INT AS channel, avg(y) AS x
    FROM logs
    WHERE n_channels = 5
    GROUP BY site_id, day_no
)
SELECT site_id, day_no, channel, coalesce(n, 0) AS n_train,
       CASE WHEN n >= 3 THEN exp(mean_y + slope * (x - mean_x)) END AS estimated_amplitude
FROM gaps LEFT JOIN lines USING (site_id, channel)
