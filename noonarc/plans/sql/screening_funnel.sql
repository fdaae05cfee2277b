SELECT family, site_id, channel, count(*) AS n_rows,
       count(*) FILTER (verdict = 'missing') AS n_missing, count(*) FILTER (verdict = 'outside') AS n_outside,
       count(*) FILTER (verdict = 'unsteady') AS n_unsteady, count(*) FILTER (verdict = 'kept') AS n_kept
FROM (
    SELECT *, CASE WHEN day_no IS NULL OR frac IS NULL OR reading IS NULL OR variability IS NULL THEN 'missing'
                   WHEN NOT frac BETWEEN 0.3 AND 0.7 THEN 'outside'
                   WHEN if(family = 'sky', variability < 1, variability <= 0.05) THEN 'kept'
                   ELSE 'unsteady' END AS verdict
    FROM all_samples
)
GROUP BY ALL
