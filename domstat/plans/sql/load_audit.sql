WITH s AS (
  SELECT line, string_split(line, chr(9)) AS f FROM staged_lines
), t AS (
  SELECT len(f) = 12 AS ok,
         f[1] = '\N' AS id_null, f[7] = '\N' AS region_null,
         TRY_CAST(NULLIF(regexp_extract(replace(replace(replace(f[2], '\\', chr(1)), '\t', ' '), chr(1), '\'),
                  '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS lat,
         TRY_CAST(NULLIF(regexp_extract(replace(replace(replace(f[3], '\\', chr(1)), '\t', ' '), chr(1), '\'),
                  '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS lon
  FROM s
)
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected_lines,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE ok AND (id_null OR region_null OR lat IS NULL OR NOT isfinite(lat)
                                            OR lon IS NULL OR NOT isfinite(lon))) AS BIGINT) AS required_null_rows
FROM t
