SELECT BoroName, count(*) AS collisions FROM final GROUP BY BoroName
