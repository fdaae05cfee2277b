SELECT *, gain / median(gain) OVER (PARTITION BY site_id, channel) AS relative_gain
FROM (
    SELECT site_id, day_no, channel, amplitude / (product(amplitude) OVER same_day / amplitude) ^ 0.2 AS gain
    FROM daily_cosine_fit
    WHERE status = 'ok' AND channel BETWEEN 1 AND 6
    WINDOW same_day AS (PARTITION BY site_id, day_no)
    QUALIFY count(*) OVER same_day = 6
)
