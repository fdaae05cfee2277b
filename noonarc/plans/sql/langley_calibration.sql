WITH lines AS (
    SELECT *, count(*) OVER curve >= 5 AND max(air_mass) OVER curve - min(air_mass) OVER curve >= 2 AS suffices,
           if(suffices, regr_intercept(log_beam, air_mass) OVER curve, NULL) AS intercept,
           if(suffices, regr_slope(log_beam, air_mass) OVER curve, NULL) AS slope
    FROM located_beam
    WHERE is_morning AND air_mass BETWEEN 2 AND 6
    WINDOW curve AS (PARTITION BY site_id, day_no, channel)
), mornings AS (
    SELECT site_id, day_no, channel, wavelength_nm, suffices, intercept, slope, count(*) AS n,
           sqrt(avg((intercept + slope * air_mass - log_beam) ^ 2)) AS rmse
    FROM lines
    GROUP BY ALL
)
SELECT site_id, day_no, channel, wavelength_nm, n,
       CASE WHEN NOT suffices THEN 'too_few' WHEN rmse > 0.01 THEN 'unsteady' ELSE 'ok' END AS status,
       exp(intercept) AS v0, -slope AS optical_depth, rmse
FROM mornings
