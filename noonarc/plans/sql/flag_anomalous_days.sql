WITH centred AS (
    SELECT *, label - prediction AS departure, departure - median(departure) OVER (PARTITION BY site_id) AS excess
    FROM anomaly_scores
), scaled AS (
    SELECT site_id, day_no, departure,
           excess / (1.4826 * nullif(median(abs(excess)) OVER (PARTITION BY site_id), 0)) AS robust_z
    FROM centred
)
SELECT *, coalesce(abs(robust_z) > 3.5, false) AS flagged FROM scaled
