WITH steps AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY site_id ORDER BY day_no) AS step FROM flag_anomalous_days
), episodes AS (
    SELECT *, count(*) FILTER (NOT flagged OR step > 7) OVER (PARTITION BY site_id ORDER BY day_no) AS episode
    FROM steps
)
SELECT site_id, min(day_no) AS first_day_no, max(day_no) AS last_day_no, count(*) AS n_days,
       avg(departure) AS mean_departure, first(day_no ORDER BY abs(departure) DESC, day_no) AS peak_day_no
FROM episodes
WHERE flagged
GROUP BY site_id, episode
