SELECT house_id, region, locality_name, address, square, maintenance_year, population
FROM houses WHERE square > 60
ORDER BY square DESC, house_id ASC NULLS LAST, region ASC NULLS LAST, locality_name ASC NULLS LAST,
         address ASC NULLS LAST, maintenance_year ASC NULLS LAST, population ASC NULLS LAST
LIMIT 25
