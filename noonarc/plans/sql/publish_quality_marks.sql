WITH samples AS (
    SELECT *, day_no IS NOT NULL AND isfinite(frac) AND frac BETWEEN 0 AND 1 AS timed,
           count(*) OVER instant >= 5 AND count(DISTINCT diffuse) OVER instant > 1 AS crowded
    FROM diffuse_samples
    WINDOW instant AS (PARTITION BY site_id, day_no, channel, frac, received_at)
)
SELECT site_id, channel, day_no, frac, diffuse,
       if(timed AND isfinite(diffuse) AND diffuse != -9999, 0, 1)
       + if(isfinite(diffuse_var) AND diffuse_var BETWEEN 0 AND 0.05, 0, 2)
       + if(day_no < 1 OR timed AND crowded, 4, 0)
       + if(EXISTS (SELECT 1 FROM stuck_sensor_runs r WHERE r.site_id = s.site_id AND r.channel = s.channel
                    AND r.day_no = s.day_no AND s.frac BETWEEN from_frac AND to_frac), 8, 0)
       + if(EXISTS (SELECT 1 FROM gain_fault_periods p WHERE p.site_id = s.site_id AND p.channel = s.channel
                    AND s.day_no BETWEEN first_day_no AND last_day_no), 16, 0)
       + if(EXISTS (SELECT 1 FROM anomaly_episodes e WHERE e.site_id = s.site_id
                    AND s.day_no BETWEEN first_day_no AND last_day_no), 32, 0)
       + if(EXISTS (SELECT 1 FROM fault_reports r WHERE r.site_id = s.site_id
                    AND coalesce(r.channel, s.channel) = s.channel
                    AND s.day_no BETWEEN first_day_no AND coalesce(last_day_no, s.day_no)), 64, 0) AS quality
FROM samples s
