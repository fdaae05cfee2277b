SELECT site_id, channel, day_no, frac, diffuse_var, diffuse,
       CASE WHEN line_id IS NULL THEN 'stored'
            WHEN bool_or(line_id IS NULL) OVER (PARTITION BY site_id, channel, day_no, frac) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (
    SELECT * FROM diffuse_samples
    UNION ALL BY NAME
    SELECT loaded.*, received_at FROM load_diffuse_files loaded JOIN raw_lines USING (line_id)
)
WHERE day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY site_id, channel, day_no, frac
    ORDER BY received_at DESC, line_id DESC NULLS LAST, diffuse DESC NULLS LAST, diffuse_var DESC NULLS LAST) = 1
