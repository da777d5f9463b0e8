WITH received AS (
  SELECT f.file_id, f.file_name, f.landed_at, m.records AS expected_records,
    count(l.line_id) FILTER (WHERE l.line_no > 0 AND l.text <> '') AS received_records
  FROM export_files f LEFT JOIN export_lines l USING (file_id) LEFT JOIN export_manifests m USING (file_name) GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN expected_records IS NULL THEN 'unverified' WHEN received_records = expected_records THEN 'complete'
    WHEN received_records < expected_records THEN 'truncated' ELSE 'excess' END AS status
  FROM received
)
SELECT file_id, file_name, expected_records, received_records, status,
  status = 'complete' AND row_number() OVER (PARTITION BY file_name, status ORDER BY landed_at, file_id) = 1 AS loaded
FROM judged
