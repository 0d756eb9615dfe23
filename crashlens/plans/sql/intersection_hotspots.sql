SELECT BoroName, street_a, street_b, collisions, harmful, injured,
  CAST(row_number() OVER (ORDER BY harmful DESC, collisions DESC, BoroName, street_a, street_b) AS INTEGER) AS rank
FROM (
  SELECT BoroName, least(a, b) AS street_a, greatest(a, b) AS street_b, count(*) AS collisions,
    count(*) FILTER (WHERE severity <> 'No Casualty') AS harmful, CAST(sum(total_injured) AS BIGINT) AS injured
  FROM (SELECT BoroName, NULLIF(upper(regexp_replace(regexp_replace(on_street_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS a, NULLIF(upper(regexp_replace(regexp_replace(cross_street_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS b, severity, total_injured
        FROM final WHERE location_type = 'intersection')
  WHERE a IS NOT NULL AND b IS NOT NULL
  GROUP BY BoroName, least(a, b), greatest(a, b))
ORDER BY rank LIMIT 25
