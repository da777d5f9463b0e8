SELECT region, CAST(count(*) AS BIGINT) AS count FROM houses
GROUP BY region ORDER BY count DESC, region ASC NULLS LAST LIMIT 10
