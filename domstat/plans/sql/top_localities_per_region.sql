SELECT region, CAST(rnk AS INTEGER) AS rank, locality_name, count FROM (
  SELECT region, locality_name, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, locality_name ASC NULLS LAST) AS rnk
  FROM houses GROUP BY region, locality_name)
WHERE rnk <= 10
