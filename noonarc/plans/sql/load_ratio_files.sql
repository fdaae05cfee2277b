SELECT line_id, site_id, channel, day_no, numbers[2] AS frac, numbers[3] AS ratio, numbers[4] AS ratio_var
FROM classified_lines
WHERE family = 'ratio' AND reason IS NULL
