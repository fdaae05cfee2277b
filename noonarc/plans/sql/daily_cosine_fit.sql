-- Works on the samples themselves: the best frequency of a grid, then bisection on the error's slope.
WITH RECURSIVE curves AS (
    SELECT site_id, day_no, channel, row_number() OVER (ORDER BY site_id, day_no, channel) AS curve,
           count(*) AS n,
           CASE WHEN count(*) < 3 THEN 'too_few'
                WHEN NOT bool_and(isfinite(diffuse)) THEN 'non_finite'
                WHEN count(DISTINCT frac) < 3 OR min(diffuse) = max(diffuse) THEN 'singular' END AS defect
    FROM screen_sunny_diffuse
    GROUP BY site_id, day_no, channel
), points AS MATERIALIZED (
    SELECT curve, frac - 0.5 AS t, diffuse AS y
    FROM screen_sunny_diffuse JOIN curves USING (site_id, day_no, channel)
    WHERE defect IS NULL
), grid AS (
    SELECT curve, omega, sum(cos(omega * t) ^ 2) AS cc, sum(sin(omega * t) ^ 2) AS ss,
           sum(cos(omega * t) * sin(omega * t)) AS cs,
           sum(y * cos(omega * t)) AS yc, sum(y * sin(omega * t)) AS ys
    FROM (SELECT *, unnest(range(4, 49)) / 4 AS omega FROM points)
    GROUP BY curve, omega
), search AS (
    SELECT curve, 0.125::DOUBLE AS step, NULL::DOUBLE AS a, NULL::DOUBLE AS b,
           arg_max(omega, (yc * yc * ss - 2 * yc * ys * cs + ys * ys * cc) / (cc * ss - cs * cs)) AS omega
    FROM grid
    GROUP BY curve
    UNION ALL
    SELECT curve, step / 2,
           (yc * ss - ys * cs) / (cc * ss - cs * cs) AS a, (ys * cc - yc * cs) / (cc * ss - cs * cs) AS b,
           omega - step * sign(a * b * tc2 + (b * b - a * a) * ts2 / 2 + a * tys - b * tyc)
    FROM (
        SELECT curve, step, omega, sum(cos(omega * t) ^ 2) AS cc, sum(sin(omega * t) ^ 2) AS ss,
               sum(cos(omega * t) * sin(omega * t)) AS cs,
               sum(y * cos(omega * t)) AS yc, sum(y * sin(omega * t)) AS ys,
               sum(t * y * cos(omega * t)) AS tyc, sum(t * y * sin(omega * t)) AS tys,
               sum(t * cos(2 * omega * t)) AS tc2, sum(t * sin(2 * omega * t)) AS ts2
        FROM search JOIN points USING (curve)
        WHERE step > 1e-14
        GROUP BY curve, step, omega
    )
), fits AS (
    SELECT curve, sqrt(a * a + b * b) AS amplitude, omega, 0.5 + atan2(b, a) / omega AS phase,
           sqrt(sum((a * cos(omega * t) + b * sin(omega * t) - y) ^ 2)) / count(*) AS fit_error
    FROM search JOIN points USING (curve)
    WHERE step <= 1e-14 AND omega > 1 AND omega < 12
    GROUP BY curve, a, b, omega
)
SELECT site_id, day_no, channel, n, coalesce(defect, if(omega IS NULL, 'not_converged', 'ok')) AS status,
       amplitude, omega, phase, fit_error
FROM curves LEFT JOIN fits USING (curve)
