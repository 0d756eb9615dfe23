SELECT vehicle_type, count(*) AS appearances, count(DISTINCT rid) AS collisions,
  CAST(sum(CASE WHEN first_in_row THEN total_killed ELSE 0 END) AS BIGINT) AS killed
FROM (
  SELECT *, row_number() OVER (PARTITION BY rid, vehicle_type) = 1 AS first_in_row
  FROM (SELECT rid, total_killed, NULLIF(lower(regexp_replace(regexp_replace(raw_type, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS vehicle_type FROM (
    SELECT rid, total_killed, unnest([vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, vehicle_type_code_5]) AS raw_type FROM (
      SELECT row_number() OVER () AS rid, * FROM final)))
  WHERE vehicle_type IS NOT NULL)
GROUP BY vehicle_type
