WITH angles AS (
    SELECT *, radians(360 * (frac - 0.5) + longitude - 15 * utc_offset) AS hour_angle,
           radians(23.45 * sin(radians(360 * (284 + day_no) / 365))) AS declination
    FROM beam_samples JOIN site_setups USING (site_id)
    WHERE day_no IS NOT NULL AND isfinite(frac + beam_var + beam) AND isfinite(latitude + longitude + utc_offset)
      AND frac BETWEEN 0 AND 1 AND beam_var BETWEEN 0 AND 0.05 AND beam > 0
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(utc_offset) <= 14
)
SELECT site_id, day_no, channel, frac, sin(hour_angle) < 0 AS is_morning,
       CASE WHEN channel > 0 AND isfinite(wavelengths_nm[channel]) AND wavelengths_nm[channel] > 0
            THEN wavelengths_nm[channel] END AS wavelength_nm,
       1 / (sin(radians(latitude)) * sin(declination) + cos(radians(latitude)) * cos(declination) * cos(hour_angle))
           AS air_mass,
       ln(beam / (1 + 0.033 * cos(radians(360 * day_no / 365)))) AS log_beam
FROM angles
