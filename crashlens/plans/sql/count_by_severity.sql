SELECT severity, count(*) AS collisions FROM final GROUP BY severity
