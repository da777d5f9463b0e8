SELECT CAST(floor(maintenance_year / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS count
FROM houses GROUP BY 1 ORDER BY 1 NULLS FIRST
