SELECT latitude, longitude, CAST(count(DISTINCT house_id) AS BIGINT) AS houses, CAST(count(*) AS BIGINT) AS rows
FROM houses WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND house_id IS NOT NULL
GROUP BY latitude, longitude HAVING count(DISTINCT house_id) >= 2
