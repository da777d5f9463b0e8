SELECT CAST(count(*) FILTER (WHERE maintenance_year IS NULL OR maintenance_year < 1800 OR maintenance_year > 2025) AS BIGINT) AS invalid_years
FROM houses
