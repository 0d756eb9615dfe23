SELECT year, status,
  CAST(CASE WHEN status = 'ok' THEN json_array_length(body) ELSE 0 END AS INTEGER) AS holidays,
  status = 'ok' AND year > COALESCE((SELECT max(year) FROM coverage WHERE status <> 'ok'), 2022) AS used
FROM coverage
