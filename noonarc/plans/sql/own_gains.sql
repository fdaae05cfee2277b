SELECT site_id, day_no, channel,
       (relative_gain / exp(median(ln(relative_gain)) OVER (PARTITION BY site_id, day_no))) ^ (5 / 6) AS own_gain
FROM channel_gain_daily
