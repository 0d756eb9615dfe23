SELECT crash_year, CAST(sum(number_of_persons_injured) AS BIGINT) AS persons_injured,
  CAST(sum(number_of_persons_killed) AS BIGINT) AS persons_killed
FROM final GROUP BY crash_year
