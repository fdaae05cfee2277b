WITH required AS (
    SELECT site_id, unnest(['irradiance_data_filter' || n || '.csv' FOR n IN range(1, 7)]
                           || ['direct_to_diff_data_filter' || n || '.csv' FOR n IN range(1, 7)]
                           || ['variability_data.csv']) AS file_name
    FROM (SELECT site_id FROM sites UNION SELECT site_id FROM raw_lines)
), tallies AS (
    SELECT site_id, file_name, count(upload_id) AS n_uploads, count(*) FILTER (accepted) AS n_accepted
    FROM required LEFT JOIN validate_uploads USING (site_id, file_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_uploads = 0 THEN 'absent' WHEN n_accepted = 0 THEN 'refused' ELSE 'present' END AS status,
       min(n_accepted) OVER (PARTITION BY site_id) > 0 AS site_ready
FROM tallies
