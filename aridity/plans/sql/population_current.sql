-- Most recent non-null population per zone code (exact code match).
SELECT place_code, population, CAST(year AS INTEGER) AS year FROM (
  SELECT *, row_number() OVER (PARTITION BY place_code ORDER BY year DESC, population DESC) AS rn
  FROM zone_population
  WHERE population IS NOT NULL AND NOT isnan(population)
    AND place_code IN (SELECT place_code FROM zones)) WHERE rn = 1
