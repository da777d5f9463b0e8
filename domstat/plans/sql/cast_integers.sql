SELECT r.maintenance_year AS maintenance_year_text, h.maintenance_year, r.population AS population_text, h.population
FROM (SELECT *, row_number() OVER () AS rid FROM house_rows) r
JOIN (SELECT *, row_number() OVER () AS rid FROM houses) h USING (rid)
