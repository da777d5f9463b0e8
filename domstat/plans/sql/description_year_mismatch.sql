SELECT house_id, maintenance_year, stated_year FROM (
  SELECT house_id, maintenance_year,
         TRY_CAST(NULLIF(regexp_extract(description, '([0-9]{4}) года постройки', 1), '') AS INTEGER) AS stated_year
  FROM houses)
WHERE stated_year IS NOT NULL AND (maintenance_year IS NULL OR maintenance_year <> stated_year)
