SELECT CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS borough_id, v AS borough_name
FROM (SELECT DISTINCT v FROM (SELECT regexp_replace(BoroName, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM final) WHERE v IS NOT NULL)
