-- Common table expressions stating the collision job in DuckDB SQL, over
-- views crash_reports, holiday_responses and zone_boundaries, with the
-- default job parameters (start year 2023, no earlier years, region US-NY):
-- landed (loaded records, person counts as landed), raw (counts as
-- integers), prepared, coverage (holiday feed walk), holidays,
-- calendar, joined, edges (zone edges in degrees) and final. Each reference
-- query is "WITH" + this list + its own SELECT. It is an independent
-- statement of what the job computes: the zone test finds the ray crossing
-- by division over all edges, the feed is read with DuckDB's JSON reader and
-- the projection runs ten unrolled latitude iterations.
landed AS (
  SELECT
    collision_id,
    CASE WHEN crash_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE crash_date END AS crash_date,
    CASE WHEN crash_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE crash_time END AS crash_time,
    CASE WHEN borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE borough END AS borough,
    CASE WHEN zip_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE zip_code END AS zip_code,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE location END AS location,
    CASE WHEN on_street_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE on_street_name END AS on_street_name,
    CASE WHEN cross_street_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cross_street_name END AS cross_street_name,
    CASE WHEN off_street_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE off_street_name END AS off_street_name,
    CASE WHEN isnan(number_of_persons_injured) THEN NULL ELSE number_of_persons_injured END AS number_of_persons_injured,
    CASE WHEN isnan(number_of_persons_killed) THEN NULL ELSE number_of_persons_killed END AS number_of_persons_killed,
    number_of_pedestrians_injured,
    number_of_pedestrians_killed,
    number_of_cyclist_injured,
    number_of_cyclist_killed,
    number_of_motorist_injured,
    number_of_motorist_killed,
    CASE WHEN contributing_factor_vehicle_1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contributing_factor_vehicle_1 END AS contributing_factor_vehicle_1,
    CASE WHEN contributing_factor_vehicle_2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contributing_factor_vehicle_2 END AS contributing_factor_vehicle_2,
    CASE WHEN contributing_factor_vehicle_3 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contributing_factor_vehicle_3 END AS contributing_factor_vehicle_3,
    CASE WHEN contributing_factor_vehicle_4 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contributing_factor_vehicle_4 END AS contributing_factor_vehicle_4,
    CASE WHEN contributing_factor_vehicle_5 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contributing_factor_vehicle_5 END AS contributing_factor_vehicle_5,
    CASE WHEN vehicle_type_code_1 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type_code_1 END AS vehicle_type_code_1,
    CASE WHEN vehicle_type_code_2 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type_code_2 END AS vehicle_type_code_2,
    CASE WHEN vehicle_type_code_3 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type_code_3 END AS vehicle_type_code_3,
    CASE WHEN vehicle_type_code_4 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type_code_4 END AS vehicle_type_code_4,
    CASE WHEN vehicle_type_code_5 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vehicle_type_code_5 END AS vehicle_type_code_5,
    ingested_at
  FROM crash_reports
),
raw AS (
  SELECT * REPLACE (
    TRY_CAST(number_of_persons_injured AS BIGINT) AS number_of_persons_injured,
    TRY_CAST(number_of_persons_killed AS BIGINT) AS number_of_persons_killed)
  FROM landed
),
prepared AS (
  SELECT * EXCLUDE (crash_date, crash_time, h, m),
    d AS crash_date,
    CASE WHEN ok THEN printf('%02d:%02d:00', h, m) END AS crash_time,
    CASE WHEN ok THEN h END AS crash_hour,
    dayname(d) AS crash_day,
    monthname(d) AS crash_month,
    CAST(year(d) AS INTEGER) AS crash_year
  FROM (
    SELECT *,
      CAST(COALESCE(try_strptime(crash_date, '%m/%d/%Y'), try_strptime(crash_date, '%Y-%m-%d'),
        try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g')) AS DATE) AS d,
      CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 1) AS INTEGER) AS h,
      CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 2) AS INTEGER) AS m,
      COALESCE(regexp_full_match(crash_time, '(\d{1,2}):(\d{2})')
        AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 1) AS INTEGER) <= 23
        AND CAST(regexp_extract(crash_time, '^(\d{1,2}):(\d{2})$', 2) AS INTEGER) <= 59, false) AS ok
    FROM raw)
  WHERE d >= DATE '2023-01-01'
),
requested AS (
  SELECT CAST(unnest(range(2023, 2022, -1)) AS INTEGER) AS year
),
coverage AS (
  SELECT q.year, r.body,
    CASE WHEN r.http_status IS NULL THEN 'missing'
      WHEN r.http_status <> 200 OR r.body IS NULL THEN 'failed'
      WHEN NOT json_valid(r.body) OR json_type(r.body) <> 'ARRAY' THEN 'malformed'
      WHEN json_array_length(r.body) = 0 THEN 'empty'
      ELSE 'ok' END AS status
  FROM requested q LEFT JOIN holiday_responses r ON r.year = q.year
),
used AS (
  SELECT year, body FROM coverage
  WHERE status = 'ok'
    AND year > COALESCE((SELECT max(year) FROM coverage WHERE status <> 'ok'), 2022)
),
holidays AS (
  SELECT year, h.date AS date, h.localName AS localName, h.counties AS counties, h."global" AS is_global
  FROM (
    SELECT year, unnest(from_json(body,
      '[{"date": "VARCHAR", "localName": "VARCHAR", "counties": ["VARCHAR"], "global": "BOOLEAN"}]')) AS h
    FROM used)
),
holiday_rows AS (
  SELECT year, h.date AS date, h.localName AS localName, h.name AS name, h.countryCode AS countryCode,
    h.fixed AS fixed, h."global" AS "global", h.counties AS counties, h.launchYear AS launchYear, h.types AS types
  FROM (
    SELECT year, unnest(from_json(body,
      '[{"date": "VARCHAR", "localName": "VARCHAR", "name": "VARCHAR", "countryCode": "VARCHAR", "fixed": "BOOLEAN",
         "global": "BOOLEAN", "counties": ["VARCHAR"], "launchYear": "INTEGER", "types": ["VARCHAR"]}]')) AS h
    FROM used)
),
calendar AS (
  SELECT CAST(strptime(date, '%Y-%m-%d') AS DATE) AS holiday_date,
    string_agg(DISTINCT localName, ' / ' ORDER BY localName) AS holiday_name
  FROM holidays
  WHERE (len(list_filter(counties, lambda c: contains(c, 'US-NY'))) > 0
      OR counties IS NULL OR COALESCE(is_global, false))
    AND date IS NOT NULL AND localName IS NOT NULL AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1
),
joined AS (
  SELECT p.*, c.holiday_date, c.holiday_name, CASE WHEN c.holiday_date IS NULL THEN 0 ELSE 1 END AS is_public_holiday
  FROM prepared p LEFT JOIN calendar c ON p.crash_date = c.holiday_date
),
cleaned AS (
  SELECT * EXCLUDE (norm_contributing_factor_vehicle_1, norm_contributing_factor_vehicle_2, norm_contributing_factor_vehicle_3, norm_contributing_factor_vehicle_4, norm_contributing_factor_vehicle_5),
    CASE WHEN norm_contributing_factor_vehicle_1 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_1 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_1 END AS contributing_factor_vehicle_1_clean, CASE WHEN norm_contributing_factor_vehicle_2 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_2 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_2 END AS contributing_factor_vehicle_2_clean, CASE WHEN norm_contributing_factor_vehicle_3 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_3 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_3 END AS contributing_factor_vehicle_3_clean, CASE WHEN norm_contributing_factor_vehicle_4 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_4 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_4 END AS contributing_factor_vehicle_4_clean, CASE WHEN norm_contributing_factor_vehicle_5 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_5 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_5 END AS contributing_factor_vehicle_5_clean
  FROM (
    SELECT * EXCLUDE (contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5),
      lower(regexp_replace(CASE WHEN contributing_factor_vehicle_1 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_1 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_1, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_2 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_2 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_2, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_3 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_3 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_3, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_4 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_4 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_4, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_5 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_5 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_5,
      CAST((vehicle_type_code_1 IS NOT NULL)::INTEGER + (vehicle_type_code_2 IS NOT NULL)::INTEGER + (vehicle_type_code_3 IS NOT NULL)::INTEGER + (vehicle_type_code_4 IS NOT NULL)::INTEGER + (vehicle_type_code_5 IS NOT NULL)::INTEGER AS INTEGER) AS Number_of_involved_Vehicles
    FROM joined
    WHERE (location IS NULL OR location <> '(0.0, 0.0)')
      AND NOT (location IS NULL AND longitude IS NULL AND latitude IS NULL AND borough IS NULL AND zip_code IS NULL)
      AND vehicle_type_code_1 IS NOT NULL AND number_of_persons_injured IS NOT NULL
      AND number_of_persons_killed IS NOT NULL
      AND longitude IS NOT NULL AND latitude IS NOT NULL AND location IS NOT NULL)
),
cleaned_prepared AS (
  SELECT * EXCLUDE (norm_contributing_factor_vehicle_1, norm_contributing_factor_vehicle_2, norm_contributing_factor_vehicle_3, norm_contributing_factor_vehicle_4, norm_contributing_factor_vehicle_5),
    CASE WHEN norm_contributing_factor_vehicle_1 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_1 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_1 END AS contributing_factor_vehicle_1_clean, CASE WHEN norm_contributing_factor_vehicle_2 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_2 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_2 END AS contributing_factor_vehicle_2_clean, CASE WHEN norm_contributing_factor_vehicle_3 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_3 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_3 END AS contributing_factor_vehicle_3_clean, CASE WHEN norm_contributing_factor_vehicle_4 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_4 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_4 END AS contributing_factor_vehicle_4_clean, CASE WHEN norm_contributing_factor_vehicle_5 = 'illnes' THEN 'illness' WHEN norm_contributing_factor_vehicle_5 IN ('1', '80') THEN NULL ELSE norm_contributing_factor_vehicle_5 END AS contributing_factor_vehicle_5_clean
  FROM (
    SELECT * EXCLUDE (contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5),
      lower(regexp_replace(CASE WHEN contributing_factor_vehicle_1 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_1 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_1, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_2 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_2 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_2, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_3 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_3 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_3, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_4 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_4 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_4, lower(regexp_replace(CASE WHEN contributing_factor_vehicle_5 = 'Unspecified' THEN NULL ELSE contributing_factor_vehicle_5 END, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_contributing_factor_vehicle_5,
      CAST((vehicle_type_code_1 IS NOT NULL)::INTEGER + (vehicle_type_code_2 IS NOT NULL)::INTEGER + (vehicle_type_code_3 IS NOT NULL)::INTEGER + (vehicle_type_code_4 IS NOT NULL)::INTEGER + (vehicle_type_code_5 IS NOT NULL)::INTEGER AS INTEGER) AS Number_of_involved_Vehicles
    FROM prepared
    WHERE (location IS NULL OR location <> '(0.0, 0.0)')
      AND NOT (location IS NULL AND longitude IS NULL AND latitude IS NULL AND borough IS NULL AND zip_code IS NULL)
      AND vehicle_type_code_1 IS NOT NULL AND number_of_persons_injured IS NOT NULL
      AND number_of_persons_killed IS NOT NULL)
),
clean_points AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM cleaned_prepared
),
all_points AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, collision_id, ingested_at, longitude, latitude FROM raw
),
points AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM cleaned
),
vertices_ft AS (
  SELECT zone_id, zone_name, part_no, ring_no, generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS v
  FROM (
    SELECT zone_id, zone_name, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
    FROM (
      SELECT zone_id, zone_name, generate_subscripts(polygons, 1) AS part_no, unnest(polygons) AS part
      FROM zone_boundaries))
),
vertices AS (
  SELECT zone_id, zone_name, part_no, ring_no, vertex_no, lon AS x, degrees(phi10) AS y
  FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi9)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi9)), CAST(0.040909595521407896 AS DOUBLE))) AS phi10
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi8)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi8)), CAST(0.040909595521407896 AS DOUBLE))) AS phi9
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi7)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi7)), CAST(0.040909595521407896 AS DOUBLE))) AS phi8
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi6)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi6)), CAST(0.040909595521407896 AS DOUBLE))) AS phi7
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi5)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi5)), CAST(0.040909595521407896 AS DOUBLE))) AS phi6
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi4)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi4)), CAST(0.040909595521407896 AS DOUBLE))) AS phi5
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi3)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi3)), CAST(0.040909595521407896 AS DOUBLE))) AS phi4
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi2)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi2)), CAST(0.040909595521407896 AS DOUBLE))) AS phi3
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi1)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi1)), CAST(0.040909595521407896 AS DOUBLE))) AS phi2
    FROM (SELECT *, pi() / 2 - 2 * atan(t * pow((1 - CAST(0.08181919104281579 AS DOUBLE) * sin(phi0)) / (1 + CAST(0.08181919104281579 AS DOUBLE) * sin(phi0)), CAST(0.040909595521407896 AS DOUBLE))) AS phi1
    FROM (SELECT zone_id, zone_name, part_no, ring_no, vertex_no,
      degrees(atan2(xm, dy) / CAST(0.6540820912037972 AS DOUBLE)) + (CAST(-74.0 AS DOUBLE)) AS lon,
      t, pi() / 2 - 2 * atan(t) AS phi0
    FROM (
      SELECT *, pow(sqrt(xm * xm + dy * dy) / (CAST(6378137.0 AS DOUBLE) * CAST(1.9264610677256435 AS DOUBLE)), 1.0 / CAST(0.6540820912037972 AS DOUBLE)) AS t
      FROM (
        SELECT zone_id, zone_name, part_no, ring_no, vertex_no,
          (v.x - CAST(984250.0 AS DOUBLE)) * CAST(0.3048006096012192 AS DOUBLE) AS xm,
          CAST(7462536.3011428565 AS DOUBLE) - (v.y - CAST(0.0 AS DOUBLE)) * CAST(0.3048006096012192 AS DOUBLE) AS dy
        FROM vertices_ft)))))))))))))
),
edges AS (
  SELECT * FROM (
    SELECT zone_id, zone_name, x AS x1, y AS y1,
      lead(x) OVER (PARTITION BY zone_id, part_no, ring_no ORDER BY vertex_no) AS x2,
      lead(y) OVER (PARTITION BY zone_id, part_no, ring_no ORDER BY vertex_no) AS y2
    FROM vertices)
  WHERE x2 IS NOT NULL
),
tests AS (
  SELECT p.rid, e.zone_id, e.zone_name,
    sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
      AND e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.longitude THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
      AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS touching
  FROM points p JOIN edges e
    ON p.latitude >= least(e.y1, e.y2) AND p.latitude <= greatest(e.y1, e.y2)
  GROUP BY p.rid, e.zone_id, e.zone_name
),
clean_tests AS (
  SELECT p.rid, e.zone_id, e.zone_name,
    sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
      AND e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.longitude THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
      AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS touching
  FROM clean_points p JOIN edges e
    ON p.latitude >= least(e.y1, e.y2) AND p.latitude <= greatest(e.y1, e.y2)
  GROUP BY p.rid, e.zone_id, e.zone_name
),
all_tests AS (
  SELECT p.rid, e.zone_id, e.zone_name,
    sum(CASE WHEN (e.y1 > p.latitude) <> (e.y2 > p.latitude)
      AND e.x1 + (p.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.longitude THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1) = 0
      AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS touching
  FROM all_points p JOIN edges e
    ON p.latitude >= least(e.y1, e.y2) AND p.latitude <= greatest(e.y1, e.y2)
  GROUP BY p.rid, e.zone_id, e.zone_name
),
located AS (
  SELECT p.*, t.zone_name AS BoroName
  FROM points p JOIN tests t ON p.rid = t.rid
  WHERE t.crossings % 2 = 1 AND NOT t.touching
),
final AS (
SELECT collision_id, crash_date, crash_time, zip_code, latitude, longitude, location, on_street_name,
  cross_street_name, off_street_name, number_of_persons_injured, number_of_persons_killed,
  number_of_pedestrians_injured, number_of_pedestrians_killed, number_of_cyclist_injured,
  number_of_cyclist_killed, number_of_motorist_injured, number_of_motorist_killed,
  contributing_factor_vehicle_1_clean AS contributing_factor_vehicle_1, contributing_factor_vehicle_2_clean AS contributing_factor_vehicle_2, contributing_factor_vehicle_3_clean AS contributing_factor_vehicle_3, contributing_factor_vehicle_4_clean AS contributing_factor_vehicle_4, contributing_factor_vehicle_5_clean AS contributing_factor_vehicle_5,
  vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, vehicle_type_code_5,
  ingested_at, crash_hour, crash_day, crash_month, crash_year, holiday_name, is_public_holiday,
  Number_of_involved_Vehicles, {'x': longitude, 'y': latitude} AS geometry, BoroName,
  total_injured, total_killed,
  CASE WHEN total_killed > 0 THEN 'Fatal' WHEN total_injured > 0 THEN 'Injury' ELSE 'No Casualty' END AS severity,
  CASE WHEN on_street_name IS NOT NULL AND cross_street_name IS NOT NULL THEN 'intersection'
    WHEN on_street_name IS NOT NULL THEN 'mid_block' ELSE 'off_street' END AS location_type
FROM (
  SELECT *,
    CAST(COALESCE(number_of_persons_injured, 0) + COALESCE(number_of_pedestrians_injured, 0)
      + COALESCE(number_of_cyclist_injured, 0) + COALESCE(number_of_motorist_injured, 0) AS BIGINT) AS total_injured,
    CAST(COALESCE(number_of_persons_killed, 0) + COALESCE(number_of_pedestrians_killed, 0)
      + COALESCE(number_of_cyclist_killed, 0) + COALESCE(number_of_motorist_killed, 0) AS BIGINT) AS total_killed
  FROM located)
)
