WITH spell AS (
  SELECT region, count(*) AS n, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region_key
  FROM house_rows WHERE region IS NOT NULL AND region NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY region
)
SELECT region_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(region, (-n, region)) AS main_spelling
FROM spell GROUP BY region_key HAVING count(*) >= 2
