WITH midday AS (
    SELECT * FROM located_beam
    WHERE channel BETWEEN 1 AND 5 AND frac BETWEEN 0.3 AND 0.7 AND air_mass > 0 AND air_mass <= 6
), calibrations AS (
    SELECT *, (SELECT median(v0) FROM langley_calibration l
               WHERE status = 'ok' AND (l.site_id, l.channel) = (c.site_id, c.channel)
                 AND abs(l.day_no - c.day_no) <= 7) AS v0
    FROM (SELECT DISTINCT site_id, day_no, channel FROM midday) c
), depths AS (
    SELECT site_id, day_no, channel, wavelength_nm, count(*) AS n, v0,
           median((ln(v0) - log_beam) / air_mass) AS total_depth,
           total_depth - 0.0088 * pow(wavelength_nm / 1000, -4.05) AS aerosol_depth
    FROM midday JOIN calibrations USING (site_id, day_no, channel)
    GROUP BY site_id, day_no, channel, wavelength_nm, v0
), exponents AS (
    SELECT site_id, day_no, -regr_slope(ln(aerosol_depth), ln(wavelength_nm)) AS angstrom
    FROM depths
    WHERE aerosol_depth > 0
    GROUP BY ALL
    HAVING count(DISTINCT wavelength_nm) >= 2
)
SELECT * FROM depths LEFT JOIN exponents USING (site_id, day_no)
