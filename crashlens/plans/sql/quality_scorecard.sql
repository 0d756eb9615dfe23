SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'bad_date' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE crash_date IS NOT NULL AND COALESCE(try_strptime(crash_date, '%m/%d/%Y'), try_strptime(crash_date, '%Y-%m-%d'), try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g')) IS NULL) AS rows_broken,
  CAST(count(*) FILTER (WHERE crash_date IS NOT NULL AND COALESCE(try_strptime(crash_date, '%m/%d/%Y'), try_strptime(crash_date, '%Y-%m-%d'), try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g')) IS NULL) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'null_date' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE crash_date IS NULL) AS rows_broken,
  CAST(count(*) FILTER (WHERE crash_date IS NULL) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'bad_time' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE crash_time IS NOT NULL AND NOT COALESCE(regexp_full_match(crash_time, '(\d{1,2}):(\d{2})') AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 1) AS INTEGER) <= 23 AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 2) AS INTEGER) <= 59, false)) AS rows_broken,
  CAST(count(*) FILTER (WHERE crash_time IS NOT NULL AND NOT COALESCE(regexp_full_match(crash_time, '(\d{1,2}):(\d{2})') AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 1) AS INTEGER) <= 23 AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 2) AS INTEGER) <= 59, false)) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'fractional_count' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE (number_of_persons_injured IS NOT NULL AND number_of_persons_injured <> floor(number_of_persons_injured)) OR (number_of_persons_killed IS NOT NULL AND number_of_persons_killed <> floor(number_of_persons_killed))) AS rows_broken,
  CAST(count(*) FILTER (WHERE (number_of_persons_injured IS NOT NULL AND number_of_persons_injured <> floor(number_of_persons_injured)) OR (number_of_persons_killed IS NOT NULL AND number_of_persons_killed <> floor(number_of_persons_killed))) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'zero_location' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE location = '(0.0, 0.0)') AS rows_broken,
  CAST(count(*) FILTER (WHERE location = '(0.0, 0.0)') AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'no_place' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE location IS NULL AND longitude IS NULL AND latitude IS NULL AND borough IS NULL AND zip_code IS NULL) AS rows_broken,
  CAST(count(*) FILTER (WHERE location IS NULL AND longitude IS NULL AND latitude IS NULL AND borough IS NULL AND zip_code IS NULL) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, 'incomplete' AS rule, count(*) AS rows_landed,
  count(*) FILTER (WHERE vehicle_type_code_1 IS NULL OR number_of_persons_injured IS NULL OR number_of_persons_killed IS NULL) AS rows_broken,
  CAST(count(*) FILTER (WHERE vehicle_type_code_1 IS NULL OR number_of_persons_injured IS NULL OR number_of_persons_killed IS NULL) AS DOUBLE) / count(*) AS share
FROM landed GROUP BY 1
