SELECT cell_x, cell_y, count(*) AS collisions,
  cell_x * CAST(0.005 AS DOUBLE) AS min_lon, cell_y * CAST(0.005 AS DOUBLE) AS min_lat
FROM (SELECT CAST(floor(longitude / CAST(0.005 AS DOUBLE)) AS BIGINT) AS cell_x,
             CAST(floor(latitude / CAST(0.005 AS DOUBLE)) AS BIGINT) AS cell_y FROM final)
GROUP BY cell_x, cell_y
