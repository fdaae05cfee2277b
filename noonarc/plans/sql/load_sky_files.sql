SELECT line_id, site_id, day_no, numbers[2] AS frac, numbers[3] AS variability
FROM classified_lines
WHERE family = 'sky' AND reason IS NULL
