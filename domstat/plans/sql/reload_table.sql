SELECT * FROM houses
