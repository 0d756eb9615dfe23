SELECT raw_value, cleaned_value, occurrences,
  cleaned_value IS NULL OR cleaned_value <> raw_value AS changed
FROM (
  SELECT raw_value, CASE WHEN norm = 'illnes' THEN 'illness' WHEN norm IN ('1', '80') THEN NULL ELSE norm END AS cleaned_value, occurrences FROM (
    SELECT raw_value, occurrences,
      lower(regexp_replace(CASE WHEN raw_value = 'Unspecified' THEN NULL ELSE raw_value END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm
    FROM (SELECT raw_value, count(*) AS occurrences
          FROM (SELECT unnest([contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5]) AS raw_value FROM prepared)
          WHERE raw_value IS NOT NULL GROUP BY raw_value)))
