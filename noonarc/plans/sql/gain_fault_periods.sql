WITH days AS (
    SELECT *, if(abs(own_gain - 1) > 0.1, sign(own_gain - 1), 0) AS direction, EXISTS (
        SELECT 1 FROM fault_reports r
        WHERE r.site_id = g.site_id AND coalesce(r.channel, g.channel) = g.channel
          AND g.day_no BETWEEN first_day_no AND coalesce(last_day_no, g.day_no)) AS reported
    FROM own_gains g
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, channel ORDER BY day_no)
              - row_number() OVER (PARTITION BY site_id, channel, direction ORDER BY day_no) AS run
    FROM days
)
SELECT site_id, channel, min(day_no) AS first_day_no, max(day_no) AS last_day_no, count(*) AS n_days,
       count(*) FILTER (reported) AS n_reported, median(own_gain) AS own_gain
FROM runs
WHERE direction != 0
GROUP BY site_id, channel, direction, run
HAVING count(*) >= 2
