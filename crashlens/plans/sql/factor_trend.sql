SELECT crash_year, factor, citations,
  CAST(citations AS DOUBLE) / sum(citations) OVER (PARTITION BY crash_year) AS share
FROM (
  SELECT crash_year, factor, count(*) AS citations
  FROM (SELECT crash_year, unnest([contributing_factor_vehicle_1, contributing_factor_vehicle_2,
          contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5]) AS factor
        FROM final)
  WHERE factor IS NOT NULL
  GROUP BY crash_year, factor)
