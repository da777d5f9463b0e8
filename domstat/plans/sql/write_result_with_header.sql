-- The result file: a header line, then the top-25 rows escaped, in query order.
SELECT 0 AS line_no, 'house_id' || chr(9) || 'region' || chr(9) || 'locality_name' || chr(9) || 'address' || chr(9) || 'square' || chr(9) || 'maintenance_year' || chr(9) || 'population' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY square DESC, house_id ASC NULLS LAST, region ASC NULLS LAST, locality_name ASC NULLS LAST, address ASC NULLS LAST, maintenance_year ASC NULLS LAST, population ASC NULLS LAST) AS INTEGER) AS line_no,
  concat_ws(chr(9),
    coalesce(replace(replace(replace(replace(house_id, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(region, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(locality_name, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(address, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(CAST(square AS VARCHAR), '\N'),
    coalesce(CAST(maintenance_year AS VARCHAR), '\N'),
    coalesce(CAST(population AS VARCHAR), '\N')) AS line
FROM (SELECT * FROM houses WHERE square > 60
      ORDER BY square DESC, house_id ASC NULLS LAST, region ASC NULLS LAST, locality_name ASC NULLS LAST,
               address ASC NULLS LAST, maintenance_year ASC NULLS LAST, population ASC NULLS LAST
      LIMIT 25)
