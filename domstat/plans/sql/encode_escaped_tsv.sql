-- One escaped line per cleaned row: NULL as \N; backslash, tab, LF and CR escaped; numbers as shortest text.
SELECT concat_ws(chr(9),
    coalesce(replace(replace(replace(replace(house_id, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(CAST(latitude AS VARCHAR), '\N'),
    coalesce(CAST(longitude AS VARCHAR), '\N'),
    coalesce(CAST(maintenance_year AS VARCHAR), '\N'),
    coalesce(CAST(square AS VARCHAR), '\N'),
    coalesce(CAST(population AS VARCHAR), '\N'),
    coalesce(replace(replace(replace(replace(region, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(locality_name, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(address, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(replace(replace(replace(replace(full_address, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'),
    coalesce(CAST(communal_service_id AS VARCHAR), '\N'),
    coalesce(replace(replace(replace(replace(description, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')) AS line
FROM houses
