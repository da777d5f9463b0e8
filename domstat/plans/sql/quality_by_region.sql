SELECT h.region,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE (r.house_id IS NULL OR r.house_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
                         AND (r.latitude IS NULL OR r.latitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
                         AND (r.longitude IS NULL OR r.longitude IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS BIGINT) AS empty_rows,
  CAST(count(*) FILTER (WHERE h.maintenance_year IS NULL OR h.maintenance_year < 1800 OR h.maintenance_year > 2025) AS BIGINT) AS invalid_years,
  CAST(count(*) FILTER (WHERE h.house_id IS NULL OR h.latitude IS NULL OR h.longitude IS NULL OR h.region IS NULL) AS BIGINT) AS required_null_rows,
  CAST(count(*) FILTER (WHERE h.square IS NULL) AS BIGINT) AS null_area_rows
FROM (SELECT *, row_number() OVER () AS rid FROM house_rows) r
JOIN (SELECT *, row_number() OVER () AS rid FROM houses) h USING (rid)
GROUP BY h.region
