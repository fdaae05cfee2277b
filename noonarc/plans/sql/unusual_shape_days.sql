SELECT *
FROM (
    SELECT own.site_id, own.day_no, own.channel, list_distance(own.shape, peer.shape) / sqrt(31) AS distance,
           peer.site_id AS nearest_site_id, peer.day_no AS nearest_day_no
    FROM daily_shapes own JOIN daily_shapes peer ON own.channel = peer.channel AND own.day_no != peer.day_no
    QUALIFY row_number() OVER (
        PARTITION BY own.site_id, own.day_no, own.channel ORDER BY distance, peer.site_id, peer.day_no) = 1
)
WHERE distance > 0.01
