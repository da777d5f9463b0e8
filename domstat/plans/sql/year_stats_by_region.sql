SELECT region, CAST(count(*) AS BIGINT) AS houses, round(avg(maintenance_year), 2) AS avg_year,
       CAST(quantile_disc(maintenance_year, 0.5) AS INTEGER) AS median_year,
       CAST(count(*) FILTER (WHERE maintenance_year IS NULL OR maintenance_year < 1800 OR maintenance_year > 2025) AS BIGINT) AS invalid_years
FROM houses GROUP BY region
