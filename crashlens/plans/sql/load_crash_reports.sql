SELECT * FROM raw
