SELECT CAST(quantile_disc(maintenance_year, 0.5) AS INTEGER) AS median_year FROM houses
