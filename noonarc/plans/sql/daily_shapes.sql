WITH instants AS (
    SELECT site_id, day_no, channel, frac, avg(diffuse) AS diffuse
    FROM screen_sunny_diffuse
    WHERE isfinite(diffuse) AND diffuse != -9999
    GROUP BY ALL
), brackets AS (
    SELECT site_id, day_no, channel, point,
           max(frac) FILTER (frac <= point) AS from_frac, max_by(diffuse, frac) FILTER (frac <= point) AS from_value,
           min(frac) FILTER (frac >= point) AS to_frac, min_by(diffuse, frac) FILTER (frac >= point) AS to_value
    FROM instants, (SELECT k / 100 AS point FROM range(35, 66) AS points(k))
    GROUP BY ALL
), curves AS (
    SELECT site_id, day_no, channel, list(from_value + if(to_frac = from_frac, 0,
               (to_value - from_value) * (point - from_frac) / (to_frac - from_frac)) ORDER BY point) AS readings
    FROM brackets
    WHERE to_frac - from_frac <= 0.065
    GROUP BY ALL
)
SELECT site_id, day_no, channel, [reading / list_avg(readings) FOR reading IN readings] AS shape
FROM curves
WHERE len(readings) = 31 AND list_avg(readings) > 0
