SELECT BoroName, street, collisions, injured, killed, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY BoroName ORDER BY collisions DESC, street) AS rank FROM (
    SELECT BoroName, street, count(*) AS collisions, CAST(sum(total_injured) AS BIGINT) AS injured,
      CAST(sum(total_killed) AS BIGINT) AS killed
    FROM (SELECT BoroName, NULLIF(upper(regexp_replace(regexp_replace(on_street_name, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS street, total_injured, total_killed FROM final)
    WHERE street IS NOT NULL GROUP BY BoroName, street))
WHERE rank <= 10
