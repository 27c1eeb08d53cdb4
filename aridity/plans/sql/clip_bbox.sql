-- Current forecast cells inside the zones' total bounds rounded outward to whole degrees.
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
), pts AS (
  SELECT CAST(unnest(regexp_extract_all(geometry, '\[\s*(-?[0-9][0-9.eE+-]*)\s*,\s*-?[0-9][0-9.eE+-]*\s*\]', 1)) AS DOUBLE) AS x,
         CAST(unnest(regexp_extract_all(geometry, '\[\s*-?[0-9][0-9.eE+-]*\s*,\s*(-?[0-9][0-9.eE+-]*)\s*\]', 1)) AS DOUBLE) AS y
  FROM zones WHERE geometry IS NOT NULL
), b AS (SELECT floor(min(x)) AS x0, ceil(max(x)) AS x1, floor(min(y)) AS y0, ceil(max(y)) AS y1 FROM pts)
SELECT issue, lead, ix, iy, lon, lat, below, normal, above, prec
FROM fc, b WHERE lon BETWEEN x0 AND x1 AND lat BETWEEN y0 AND y1
