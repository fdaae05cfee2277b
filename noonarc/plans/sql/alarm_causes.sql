SELECT site_id, day_no, departure, channel AS suspect_channel, own_gain,
       CASE WHEN abs(own_gain - 1) <= 0.1 THEN 'unexplained'
            WHEN channel = 1 THEN 'scored_channel' ELSE 'other_channel' END AS cause
FROM flag_anomalous_days JOIN own_gains USING (site_id, day_no)
WHERE flagged
QUALIFY row_number() OVER (PARTITION BY site_id, day_no ORDER BY abs(ln(own_gain)) DESC, channel DESC) = 1
