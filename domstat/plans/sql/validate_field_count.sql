SELECT line_id, CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count,
       len(string_split(line, chr(9))) = 12 AS accepted
FROM staged_lines
