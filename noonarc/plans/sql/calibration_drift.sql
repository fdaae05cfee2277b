SELECT site_id, channel, count(DISTINCT a.day_no) + 1 AS n_days,
       min(a.day_no) AS first_day_no, max(b.day_no) AS last_day_no,
       36500 * median(ln(b.v0 / a.v0) / (b.day_no - a.day_no)) AS drift_percent_per_year
FROM langley_calibration a JOIN langley_calibration b USING (site_id, channel, status)
WHERE status = 'ok' AND a.day_no < b.day_no
GROUP BY site_id, channel
HAVING n_days >= 5
