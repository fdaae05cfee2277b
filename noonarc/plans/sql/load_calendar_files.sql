SELECT site_id, day_no, count(*) AS n_lines
FROM classified_lines
WHERE family = 'calendar' AND reason IS NULL
GROUP BY ALL
