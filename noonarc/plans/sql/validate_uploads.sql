SELECT r.upload_id, r.site_id, r.file_name, count(*) AS n_lines, count(*) - count(family) AS n_blank,
       count(reason) AS n_bad, min(r.line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
       first(reason ORDER BY r.line_no, reason) FILTER (reason IS NOT NULL) AS first_reason,
       count(reason) = 0 AS accepted
FROM raw_lines r LEFT JOIN classified_lines USING (line_id)
GROUP BY ALL
