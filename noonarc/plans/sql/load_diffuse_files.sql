SELECT line_id, site_id, channel, day_no, numbers[2] AS frac, numbers[3] AS diffuse_var, numbers[4] AS diffuse
FROM classified_lines
WHERE family = 'diffuse' AND reason IS NULL
