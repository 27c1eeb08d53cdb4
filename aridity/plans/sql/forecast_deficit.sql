-- Lead-1 seasonal rain below its own lower tercile, or below its mean by more than 2 mm.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issue, lead, ix, iy ORDER BY issued_at DESC,
      lon DESC, lat DESC, below DESC NULLS LAST, normal DESC NULLS LAST, above DESC NULLS LAST,
      prec DESC NULLS LAST) AS rn
    FROM forecast_grid) WHERE rn = 1
), fc AS (
  SELECT issue, lead, ix, iy, lon, lat,
    CASE WHEN isnan(below) OR below < 0 OR below > 100 THEN NULL ELSE below END AS below,
    CASE WHEN isnan(normal) OR normal < 0 OR normal > 100 THEN NULL ELSE normal END AS normal,
    CASE WHEN isnan(above) OR above < 0 OR above > 100 THEN NULL ELSE above END AS above,
    CASE WHEN isnan(prec) OR prec < 0 THEN NULL ELSE prec END AS prec, issued_at
  FROM cur
), l AS (
  SELECT issue, ix, iy, prec,
    avg(prec) OVER w AS mean, quantile_cont(prec, 0.33) OVER w AS q33
  FROM fc WHERE lead = 1 WINDOW w AS (PARTITION BY ix, iy, month(issue))
)
SELECT issue, ix, iy, prec,
  CASE WHEN prec - q33 < 0 THEN prec - q33 END AS below_q33,
  CASE WHEN mean - prec > 2 THEN mean - prec END AS below_mean
FROM l
