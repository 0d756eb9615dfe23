SELECT Number_of_involved_Vehicles, count(*) AS collisions,
  avg(CAST(total_injured AS DOUBLE)) AS mean_injured,
  avg(CASE WHEN severity = 'Fatal' THEN 1.0 ELSE 0.0 END::DOUBLE) AS fatal_share
FROM final GROUP BY Number_of_involved_Vehicles
