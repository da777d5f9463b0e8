SELECT r.square AS square_text, h.square
FROM (SELECT *, row_number() OVER () AS rid FROM house_rows) r
JOIN (SELECT *, row_number() OVER () AS rid FROM houses) h USING (rid)
