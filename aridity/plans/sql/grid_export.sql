-- Forecast bands as dense north-up rows per issue and lead, NULL for absent cells.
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
), ext AS (
  SELECT issue, lead, min(ix) AS ix0, max(ix) AS ix1, min(iy) AS iy0, max(iy) AS iy1 FROM fc GROUP BY ALL
), frame AS (
  SELECT issue, lead, ix0, ix1, iy1, unnest(generate_series(iy0, iy1)) AS iy FROM ext
), bands AS (SELECT * FROM (VALUES ('below'), ('normal'), ('above'), ('prec')) b(band)),
cells AS (
  SELECT issue, lead, ix, iy, 'below' AS band, below AS v FROM fc
  UNION ALL SELECT issue, lead, ix, iy, 'normal', normal FROM fc
  UNION ALL SELECT issue, lead, ix, iy, 'above', above FROM fc
  UNION ALL SELECT issue, lead, ix, iy, 'prec', prec FROM fc
), slots AS (
  SELECT f.issue, f.lead, b.band, f.iy, f.iy1, unnest(generate_series(f.ix0, f.ix1)) AS ix
  FROM frame f CROSS JOIN bands b
)
SELECT s.issue, s.lead, s.band, CAST(s.iy1 - s.iy AS INTEGER) AS "row", list(c.v ORDER BY s.ix) AS "values"
FROM slots s LEFT JOIN cells c
  ON c.issue = s.issue AND c.lead = s.lead AND c.band = s.band AND c.ix = s.ix AND c.iy = s.iy
GROUP BY s.issue, s.lead, s.band, s.iy, s.iy1
