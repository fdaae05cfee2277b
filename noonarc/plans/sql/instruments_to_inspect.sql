WITH days AS (
    SELECT site_id, day_no, min(p_value / share) OVER (PARTITION BY site_id ORDER BY p_value DESC) AS own_q_value
    FROM (SELECT *, cume_dist() OVER (PARTITION BY site_id ORDER BY p_value) AS share FROM fleet_false_discovery_alarms)
), combined AS (
    SELECT site_id, count(*) AS n_days, min(own_q_value) AS p_value FROM days GROUP BY ALL
), judged AS (
    SELECT *, min(p_value / share) OVER (ORDER BY p_value DESC) AS q_value, round(q_value, 9) <= 0.1 AS alarm
    FROM (SELECT *, cume_dist() OVER (ORDER BY p_value) AS share FROM combined)
), blamed AS (
    SELECT site_id, day_no
    FROM days JOIN judged USING (site_id)
    WHERE alarm AND round(own_q_value / (SELECT avg(alarm::INTEGER) FROM judged), 9) <= 0.1
)
SELECT site_id, n_days, p_value, q_value, alarm,
       count(day_no) AS n_alarm_days, min(day_no) AS first_day_no, max(day_no) AS last_day_no
FROM judged LEFT JOIN blamed USING (site_id)
GROUP BY ALL
