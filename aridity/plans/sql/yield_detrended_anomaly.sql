-- Z-score of each yield's gap to its trailing five-year mean.
WITH k AS (
  SELECT place_code, crop, year, avg(yield_t_ha) AS y FROM (
    SELECT DISTINCT place_code, crop, year, yield_t_ha FROM crop_yields
    WHERE yield_t_ha IS NOT NULL AND NOT isnan(yield_t_ha) AND yield_t_ha <> 0)
  GROUP BY ALL
), g AS (
  SELECT *, CASE WHEN count(y) OVER t = 5 THEN y - avg(y) OVER t END AS gap
  FROM k WINDOW t AS (PARTITION BY place_code, crop ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, avg(gap) OVER w AS mg, stddev_samp(gap) OVER w AS sd, count(gap) OVER w AS n
  FROM g WINDOW w AS (PARTITION BY place_code, crop)
)
SELECT place_code, crop, CAST(year AS INTEGER) AS year, gap,
  CASE WHEN n >= 2 AND sd > 0 AND gap IS NOT NULL THEN (gap - mg) / sd END AS z
FROM s
