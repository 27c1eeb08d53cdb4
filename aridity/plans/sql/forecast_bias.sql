-- Observed mean seasonal rain minus the mean positive lead-1 forecast per grid cell.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id, month ORDER BY version DESC, loaded_at DESC,
      precip DESC NULLS LAST, temp DESC NULLS LAST, pet DESC NULLS LAST, awc_in DESC NULLS LAST,
      lat DESC, lon DESC) AS rn
    FROM grid_monthly) WHERE rn = 1
), g AS (
  SELECT cell_id, month, lat, lon,
    CASE WHEN precip = -999 OR isnan(precip) THEN NULL ELSE precip END AS precip,
    CASE WHEN temp = -999 OR isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN pet = -999 OR isnan(pet) THEN NULL ELSE pet END AS pet,
    CASE WHEN isnan(awc_in) THEN NULL ELSE awc_in END AS awc_in, version, loaded_at
  FROM cur
),
cur_fc AS (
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
  FROM cur_fc
), l1 AS (SELECT * FROM fc WHERE lead = 1),
spec AS (
  SELECT (max(lon) - min(lon)) / (max(ix) - min(ix)) AS dx, (max(lat) - min(lat)) / (max(iy) - min(iy)) AS dy,
         min(lon) AS lon0, min(ix) AS ix0, min(lat) AS lat0, min(iy) AS iy0 FROM l1
), cells AS (
  SELECT c.cell_id,
    CAST(floor((c.lon - (s.lon0 - s.ix0 * s.dx)) / s.dx + 0.5) AS INTEGER) AS ix,
    CAST(floor((c.lat - (s.lat0 - s.iy0 * s.dy)) / s.dy + 0.5) AS INTEGER) AS iy
  FROM (SELECT cell_id, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY loaded_at DESC, version DESC, lat DESC,
      lon DESC) AS rn FROM grid_monthly) WHERE rn = 1) c, spec s
), pairs AS (
  SELECT c.cell_id, l1.issue, l1.prec FROM cells c JOIN l1 USING (ix, iy)
), obs AS (
  SELECT p.cell_id, p.issue, CASE WHEN count(g.precip) = 3 THEN sum(g.precip) END AS obs
  FROM pairs p CROSS JOIN (VALUES (1), (2), (3)) t(k)
  LEFT JOIN g ON g.cell_id = p.cell_id AND g.month = CAST(p.issue + to_months(t.k) AS DATE)
  GROUP BY p.cell_id, p.issue
)
SELECT p.cell_id, avg(o.obs) AS obs_mean, avg(CASE WHEN p.prec > 0 THEN p.prec END) AS fc_mean,
  avg(o.obs) - avg(CASE WHEN p.prec > 0 THEN p.prec END) AS bias
FROM pairs p LEFT JOIN obs o USING (cell_id, issue)
GROUP BY p.cell_id
