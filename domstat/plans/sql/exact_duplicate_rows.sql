SELECT house_id, latitude, longitude, maintenance_year, square, population, region, locality_name, address,
       full_address, communal_service_id, description, CAST(count(*) AS BIGINT) AS copies
FROM house_rows
GROUP BY ALL HAVING count(*) >= 2
