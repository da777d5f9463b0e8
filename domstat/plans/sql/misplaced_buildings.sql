WITH
-- Buildings over 50 km from the median coordinates of their locality, by the spherical law of haversines.
placed AS (
  SELECT house_id, region, locality_name, latitude, longitude FROM houses
  WHERE region IS NOT NULL AND locality_name IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), centres AS (
  SELECT region, locality_name, quantile_disc(latitude, 0.5) AS lat, quantile_disc(longitude, 0.5) AS lon
  FROM placed GROUP BY ALL
)
SELECT * FROM (
  SELECT placed.*, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
    + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2))) AS distance_km
  FROM placed JOIN centres USING (region, locality_name)
) WHERE distance_km > 50
