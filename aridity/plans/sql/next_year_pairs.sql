-- Each known yield with the same zone and crop's yield of exactly the next year.
WITH k AS (
  SELECT place_code, crop, year, avg(yield_t_ha) AS y FROM (
    SELECT DISTINCT place_code, crop, year, yield_t_ha FROM crop_yields
    WHERE yield_t_ha IS NOT NULL AND NOT isnan(yield_t_ha) AND yield_t_ha <> 0)
  GROUP BY ALL
)
SELECT a.place_code, a.crop, CAST(a.year AS INTEGER) AS year, a.y AS yield_t_ha, b.y AS next_yield
FROM k a LEFT JOIN k b ON a.place_code = b.place_code AND a.crop = b.crop AND b.year = a.year + 1
