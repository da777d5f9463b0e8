SELECT * FROM houses WHERE square IS NOT NULL
