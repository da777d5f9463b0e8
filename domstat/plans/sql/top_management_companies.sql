SELECT communal_service_id, CAST(count(*) AS BIGINT) AS count, CAST(count(DISTINCT region) AS BIGINT) AS regions
FROM houses WHERE communal_service_id IS NOT NULL
GROUP BY communal_service_id ORDER BY count DESC, communal_service_id ASC LIMIT 10
