SELECT BoroName, factor, count(*) AS citations, count(DISTINCT rid) AS collisions,
  CAST(sum(CASE WHEN first_in_row THEN total_injured ELSE 0 END) AS BIGINT) AS injured
FROM (
  SELECT *, row_number() OVER (PARTITION BY rid, factor) = 1 AS first_in_row
  FROM (SELECT * FROM (
    SELECT row_number() OVER () AS rid, * FROM final) AS numbered_rows,
    LATERAL (SELECT unnest([contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5]) AS factor)) WHERE factor IS NOT NULL)
GROUP BY BoroName, factor
