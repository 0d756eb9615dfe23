SELECT z.zone_id, z.zone_name, CAST(COALESCE(f.collisions, 0) AS BIGINT) AS collisions,
  z.shape_area_sqft / CAST(27878400 AS DOUBLE) AS area_sq_mi,
  COALESCE(f.collisions, 0) / (z.shape_area_sqft / CAST(27878400 AS DOUBLE)) AS per_sq_mi,
  CAST(COALESCE(f.injured, 0) AS BIGINT) AS injured
FROM zone_boundaries z
LEFT JOIN (SELECT BoroName, count(*) AS collisions, sum(total_injured) AS injured FROM final GROUP BY BoroName) f
  ON z.zone_name = f.BoroName
