-- The typed building table in DuckDB: missing tokens to NULL, lenient numbers.
WITH raw AS (
  SELECT *,
    '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$' AS num_re
  FROM house_rows
), parsed AS (
  SELECT
    CASE WHEN house_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE house_id END AS house_id,
    TRY_CAST(NULLIF(regexp_extract(latitude, num_re, 1), '') AS DOUBLE) AS latitude,
    TRY_CAST(NULLIF(regexp_extract(longitude, num_re, 1), '') AS DOUBLE) AS longitude,
    TRY_CAST(NULLIF(regexp_extract(maintenance_year, num_re, 1), '') AS DOUBLE) AS year_d,
    TRY_CAST(NULLIF(regexp_extract(replace(replace(square, ' ', ''), ',', '.'), num_re, 1), '') AS DOUBLE) AS square,
    TRY_CAST(NULLIF(regexp_extract(population, num_re, 1), '') AS DOUBLE) AS population_d,
    CASE WHEN region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END AS region,
    CASE WHEN locality_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE locality_name END AS locality_name,
    CASE WHEN address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE address END AS address,
    CASE WHEN full_address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE full_address END AS full_address,
    TRY_CAST(NULLIF(regexp_extract(communal_service_id, num_re, 1), '') AS DOUBLE) AS communal_service_id,
    CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END AS description
  FROM raw
)
SELECT
  house_id,
  CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
  CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
  TRY_CAST(trunc(CASE WHEN isfinite(year_d) THEN year_d END) AS INTEGER) AS maintenance_year,
  CASE WHEN isfinite(square) THEN square END AS square,
  TRY_CAST(trunc(CASE WHEN isfinite(population_d) THEN population_d END) AS INTEGER) AS population,
  region, locality_name, address, full_address,
  CASE WHEN isfinite(communal_service_id) THEN communal_service_id END AS communal_service_id,
  description
FROM parsed
