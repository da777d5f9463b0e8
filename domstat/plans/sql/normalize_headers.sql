SELECT file_id, CAST(pos AS INTEGER) AS position, regexp_replace(name, '^[ \t]+|[ \t]+$', '', 'g') AS column_name
FROM (
  SELECT file_id, unnest(string_split(text, ',')) AS name, generate_subscripts(string_split(text, ','), 1) AS pos
  FROM export_lines WHERE line_no = 0
)
