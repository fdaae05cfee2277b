WITH delivered AS (
    SELECT 'diffuse' AS family, line_id, site_id, channel, day_no, frac, diffuse AS reading, diffuse_var AS variability
    FROM load_diffuse_files
    UNION ALL
    SELECT 'ratio', line_id, site_id, channel, day_no, frac, ratio, ratio_var FROM load_ratio_files
    UNION ALL
    SELECT 'sky', line_id, site_id, 0, day_no, frac, variability, variability FROM load_sky_files
), latest AS (
    SELECT * EXCLUDE (line_id)
    FROM (
        SELECT * FROM all_samples
        UNION ALL BY NAME
        SELECT delivered.*, received_at FROM delivered JOIN raw_lines USING (line_id)
    )
    WHERE day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY family, site_id, channel, day_no, frac
        ORDER BY received_at DESC, line_id DESC NULLS LAST, reading DESC NULLS LAST, variability DESC NULLS LAST) = 1
)
SELECT * FROM latest WHERE isfinite(reading) AND isfinite(variability) AND -9999 NOT IN (reading, variability)
