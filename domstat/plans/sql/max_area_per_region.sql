SELECT region, locality_name, square, maintenance_year FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id ASC NULLS LAST,
         locality_name ASC NULLS LAST, maintenance_year ASC NULLS LAST) AS rn
  FROM houses WHERE square IS NOT NULL)
WHERE rn = 1 ORDER BY region NULLS FIRST
