SELECT * FROM houses WHERE square > 60
