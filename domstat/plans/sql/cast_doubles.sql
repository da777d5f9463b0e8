SELECT r.latitude AS latitude_text, h.latitude, r.longitude AS longitude_text, h.longitude,
       r.communal_service_id AS communal_service_id_text, h.communal_service_id
FROM (SELECT *, row_number() OVER () AS rid FROM house_rows) r
JOIN (SELECT *, row_number() OVER () AS rid FROM houses) h USING (rid)
