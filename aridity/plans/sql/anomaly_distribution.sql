-- Share of yield z-scores below fixed cuts, and a 0.5-wide histogram on -3..3.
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
), scores AS (SELECT z FROM zs WHERE z IS NOT NULL),
cuts AS (SELECT * FROM (VALUES (-1.5), (-1.0), (-0.5), (-0.2)) c(cut)),
bins AS (SELECT unnest(range(0, 12)) AS b)
SELECT 'cut' AS kind, cut AS value,
  CASE WHEN (SELECT count(*) FROM scores) > 0
       THEN (SELECT count(*) FROM scores WHERE z < cut) / (SELECT count(*) FROM scores) END AS amount
FROM cuts
UNION ALL
SELECT 'bin', -3.0 + b * 0.5,
  CAST((SELECT count(*) FROM scores WHERE least(greatest(floor((z + 3.0) / 0.5), 0), 11) = b) AS DOUBLE)
FROM bins
