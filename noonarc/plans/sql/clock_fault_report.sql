SELECT family, site_id, channel, received_at, day_no, fault, count(*) AS n, min(frac) AS from_frac, max(frac) AS to_frac
FROM (
    SELECT *, CASE WHEN day_no < 1 THEN 'restarted'
                   WHEN count(frac) OVER instant >= 5 AND count(DISTINCT reading) OVER instant > 1 THEN 'stalled'
              END AS fault
    FROM (SELECT * REPLACE (if(isfinite(frac) AND frac BETWEEN 0 AND 1, frac, NULL) AS frac) FROM all_samples)
    WHERE day_no IS NOT NULL
    WINDOW instant AS (PARTITION BY family, site_id, day_no, channel, frac, received_at)
)
WHERE fault IS NOT NULL
GROUP BY ALL
