WITH taken AS (
    SELECT site_id, day_no, channel, area_id,
           amplitude / median(amplitude) OVER (PARTITION BY site_id, channel) AS relative_amplitude
    FROM daily_cosine_fit JOIN sites USING (site_id)
    WHERE status = 'ok' AND area_id IS NOT NULL
)
SELECT own.site_id, day_no, channel, area_id, count(*) AS n_peers, own.relative_amplitude,
       median(peer.relative_amplitude) AS peer_median, own.relative_amplitude / peer_median AS disagreement
FROM taken own JOIN taken peer USING (area_id, day_no, channel)
WHERE own.site_id != peer.site_id
GROUP BY own.site_id, day_no, channel, area_id, own.relative_amplitude
