SELECT crash_year, count(*) AS collisions FROM final GROUP BY crash_year
