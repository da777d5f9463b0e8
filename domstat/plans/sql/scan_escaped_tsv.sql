-- Staged lines with exactly twelve tab-separated fields, decoded: exactly \N is NULL; otherwise split on
-- escaped backslashes, undo \t \n \r in each piece and join the pieces with one backslash.
WITH s AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM staged_lines
), d AS (
  SELECT line_id,
         list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE array_to_string(
           list_transform(string_split(x, '\\'),
                          lambda p: replace(replace(replace(p, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))), '\') END) AS v
  FROM s WHERE len(f) = 12
)
SELECT line_id,
  v[1] AS house_id,
  CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(v[2], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(v[2], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS latitude,
  CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(v[3], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(v[3], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS longitude,
  TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(v[4], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(v[4], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END) AS INTEGER) AS maintenance_year,
  CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(replace(replace(v[5], ' ', ''), ',', '.'), '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(replace(replace(v[5], ' ', ''), ',', '.'), '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS square,
  TRY_CAST(trunc(CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(v[6], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(v[6], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END) AS INTEGER) AS population,
  v[7] AS region,
  v[8] AS locality_name,
  v[9] AS address,
  v[10] AS full_address,
  CASE WHEN isfinite(TRY_CAST(NULLIF(regexp_extract(v[11], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(v[11], '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) END AS communal_service_id,
  v[12] AS description
FROM d
