SELECT round(avg(maintenance_year), 2) AS avg_year FROM houses
