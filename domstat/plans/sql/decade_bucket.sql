SELECT house_id, maintenance_year, CAST(floor(maintenance_year / 10) * 10 AS INTEGER) AS decade FROM houses
