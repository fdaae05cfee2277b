SELECT site_id, channel, count(DISTINCT a.day_no) + 1 AS n_days,
       min(a.day_no) AS first_day_no, max(b.day_no) AS last_day_no,
       36500 * median(ln(b.gain / a.gain) / (b.day_no - a.day_no)) AS drift_percent_per_year
FROM channel_gain_daily a JOIN channel_gain_daily b USING (site_id, channel)
WHERE a.day_no < b.day_no
GROUP BY site_id, channel
HAVING n_days >= 5
