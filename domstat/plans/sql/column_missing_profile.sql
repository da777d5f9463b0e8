WITH r AS (SELECT *, row_number() OVER () AS rid FROM house_rows),
     h AS (SELECT *, row_number() OVER () AS rid FROM houses),
     pairs AS (
  SELECT 'house_id' AS column_name, r.house_id AS raw, CAST(h.house_id AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'latitude' AS column_name, r.latitude AS raw, CAST(h.latitude AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'longitude' AS column_name, r.longitude AS raw, CAST(h.longitude AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'maintenance_year' AS column_name, r.maintenance_year AS raw, CAST(h.maintenance_year AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'square' AS column_name, r.square AS raw, CAST(h.square AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'population' AS column_name, r.population AS raw, CAST(h.population AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'region' AS column_name, r.region AS raw, CAST(h.region AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'locality_name' AS column_name, r.locality_name AS raw, CAST(h.locality_name AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'address' AS column_name, r.address AS raw, CAST(h.address AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'full_address' AS column_name, r.full_address AS raw, CAST(h.full_address AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'communal_service_id' AS column_name, r.communal_service_id AS raw, CAST(h.communal_service_id AS VARCHAR) AS typed, true AS numeric FROM r JOIN h USING (rid)
  UNION ALL
  SELECT 'description' AS column_name, r.description AS raw, CAST(h.description AS VARCHAR) AS typed, false AS numeric FROM r JOIN h USING (rid)
     )
SELECT column_name,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE raw IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS BIGINT) AS token_values,
       CAST(count(*) FILTER (WHERE numeric AND raw IS NOT NULL AND raw NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND typed IS NULL) AS BIGINT) AS unparsable_values,
       CAST(count(*) FILTER (WHERE typed IS NOT NULL) AS BIGINT) AS present_values
FROM pairs GROUP BY column_name
