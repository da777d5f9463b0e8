-- Buildings, area and mean year per map cell at each zoom level.
SELECT CAST(z AS INTEGER) AS zoom,
       floor(latitude / (16 / 2.0 ** z)) * (16 / 2.0 ** z) AS south,
       floor(longitude / (16 / 2.0 ** z)) * (16 / 2.0 ** z) AS west,
       count(*) AS buildings, sum(square) AS total_area, avg(maintenance_year) AS mean_year
FROM houses, range(11) AS levels(z)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
