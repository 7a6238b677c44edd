SELECT * FROM diversities
