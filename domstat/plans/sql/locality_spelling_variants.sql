WITH spell AS (
  SELECT locality_name, count(*) AS n, lower(regexp_replace(locality_name, '^\s+|\s+$', '', 'g')) AS locality_key
  FROM house_rows WHERE locality_name IS NOT NULL AND locality_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY locality_name
)
SELECT locality_key, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(locality_name, (-n, locality_name)) AS main_spelling
FROM spell GROUP BY locality_key HAVING count(*) >= 2
