SELECT region, CAST(count(*) AS BIGINT) AS houses, CAST(count(square) AS BIGINT) AS with_area, sum(square) AS total_area,
       min(square) AS min_area, max(square) AS max_area, avg(square) AS mean_area,
       min(maintenance_year) AS min_year, max(maintenance_year) AS max_year
FROM houses GROUP BY region
