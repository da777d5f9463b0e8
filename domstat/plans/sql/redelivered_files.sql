WITH d AS (
  SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM export_files GROUP BY file_name HAVING count(*) >= 2
), c AS (
  SELECT f.file_name, l.line_no, l.text, count(DISTINCT f.file_id) AS copies
  FROM export_lines l JOIN export_files f USING (file_id) WHERE f.file_name IN (SELECT file_name FROM d)
  GROUP BY ALL
)
SELECT d.file_name, CAST(d.deliveries AS BIGINT) AS deliveries, d.first_landed_at, d.last_landed_at,
       coalesce(min(c.copies) = d.deliveries, true) AS same_content
FROM d LEFT JOIN c USING (file_name)
GROUP BY d.file_name, d.deliveries, d.first_landed_at, d.last_landed_at
