SELECT *
FROM (
    SELECT site_id, received_at AS last_heard_at,
           lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS resumed_at,
           (epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at)) / 3600e6 AS silent_hours
    FROM (SELECT DISTINCT site_id, received_at FROM all_samples)
)
WHERE silent_hours > 24
