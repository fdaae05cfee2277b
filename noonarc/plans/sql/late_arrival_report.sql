SELECT *, sum(n_rows) OVER (PARTITION BY family, site_id ORDER BY delay_days)
          / sum(n_rows) OVER (PARTITION BY family, site_id) AS share_arrived
FROM (
    SELECT family, site_id, received_at::DATE - DATE '2024-12-31' - day_no AS delay_days,
           count(*) AS n_rows, count(DISTINCT day_no) AS n_days
    FROM all_samples
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
