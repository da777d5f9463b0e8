SELECT f.file_id, f.file_name, f.exported_at, f.landed_at, CAST(count(*) AS BIGINT) AS overtaken_by,
       CAST(floor(epoch_us(f.landed_at - f.exported_at) / 1000000) AS BIGINT) AS delay_seconds
FROM export_files f JOIN export_files g ON g.exported_at > f.exported_at AND g.landed_at < f.landed_at
GROUP BY ALL
