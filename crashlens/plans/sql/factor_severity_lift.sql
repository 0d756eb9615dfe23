SELECT factor, collisions, harmful_share,
  harmful_share / (SELECT avg(CASE WHEN severity <> 'No Casualty' THEN 1.0 ELSE 0.0 END::DOUBLE) FROM final) AS lift
FROM (
  SELECT factor, count(*) AS collisions, avg(harm) AS harmful_share FROM (
    SELECT DISTINCT rid, factor, harm FROM (
      SELECT rid, CASE WHEN severity <> 'No Casualty' THEN 1.0 ELSE 0.0 END::DOUBLE AS harm,
        unnest([contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5]) AS factor
      FROM (SELECT row_number() OVER () AS rid, * FROM final))
    WHERE factor IS NOT NULL)
  GROUP BY factor)
WHERE collisions >= 30
