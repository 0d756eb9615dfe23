SELECT *, CAST(row_number() OVER (
    ORDER BY crash_date, crash_time NULLS LAST, collision_id, ingested_at, BoroName) AS INTEGER) AS rank
FROM final
ORDER BY crash_date, crash_time NULLS LAST, collision_id, ingested_at, BoroName
LIMIT 20
