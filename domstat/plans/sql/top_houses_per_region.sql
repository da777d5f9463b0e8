SELECT region, CAST(rnk AS INTEGER) AS rank, house_id, locality_name, square FROM (
  SELECT region, house_id, locality_name, square,
         row_number() OVER (PARTITION BY region ORDER BY square DESC, house_id ASC NULLS LAST, locality_name ASC NULLS LAST) AS rnk
  FROM houses WHERE square IS NOT NULL)
WHERE rnk <= 5
