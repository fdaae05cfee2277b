SELECT family, site_id, channel, count(*) AS n_rows,
       count(*) FILTER (reading IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(reading)) AS n_non_finite,
       count(*) FILTER (reading = -9999) AS n_marked,
       min(reading) FILTER (measured) AS min_reading, max(reading) FILTER (measured) AS max_reading,
       count(*) FILTER (timed) - count(DISTINCT (day_no, frac)) FILTER (timed) AS n_repeats
FROM (
    SELECT *, isfinite(reading) AND reading != -9999 AS measured,
           day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1 AS timed
    FROM all_samples
)
GROUP BY ALL
