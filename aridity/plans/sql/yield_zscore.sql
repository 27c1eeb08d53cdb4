-- Yield z-score per zone, crop and year with the anomaly flag below -0.5.
WITH k AS (
  SELECT place_code, crop, year, avg(yield_t_ha) AS y FROM (
    SELECT DISTINCT place_code, crop, year, yield_t_ha FROM crop_yields
    WHERE yield_t_ha IS NOT NULL AND NOT isnan(yield_t_ha) AND yield_t_ha <> 0)
  GROUP BY ALL
), s AS (
  SELECT *, avg(y) OVER w AS m, stddev_samp(y) OVER w AS sd, count(y) OVER w AS n
  FROM k WINDOW w AS (PARTITION BY place_code, crop)
), zs AS (
  SELECT place_code, crop, CAST(year AS INTEGER) AS year, y AS yield_t_ha,
    CASE WHEN n >= 2 AND sd > 0 THEN (y - m) / sd END AS z FROM s
)
SELECT *, CASE WHEN z IS NOT NULL THEN z < -0.5 END AS anomaly FROM zs
