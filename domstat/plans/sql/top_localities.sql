SELECT locality_name, CAST(count(*) AS BIGINT) AS count FROM houses
GROUP BY locality_name ORDER BY count DESC, locality_name ASC NULLS LAST LIMIT 10
