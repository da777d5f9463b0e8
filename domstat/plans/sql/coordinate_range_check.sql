SELECT CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS missing_latitude,
       CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS missing_longitude,
       CAST(count(*) FILTER (WHERE latitude < -90 OR latitude > 90) AS BIGINT) AS bad_latitude,
       CAST(count(*) FILTER (WHERE longitude < -180 OR longitude > 180) AS BIGINT) AS bad_longitude
FROM houses
