SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY ingested_at DESC) AS version_rank FROM raw)
WHERE version_rank = 1
