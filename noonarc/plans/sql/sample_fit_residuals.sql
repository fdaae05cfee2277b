SELECT site_id, day_no, channel, frac, diffuse,
       amplitude * cos(omega * (frac - phase)) AS fitted, fitted - diffuse AS residual
FROM screen_sunny_diffuse JOIN daily_cosine_fit USING (site_id, day_no, channel)
WHERE status = 'ok'
