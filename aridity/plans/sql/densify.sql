-- Each cell's months from its first January to its last December, NULL where absent.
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
), bounds AS (
  SELECT cell_id, min(year(month)) AS y0, max(year(month)) AS y1 FROM g GROUP BY ALL
), cal AS (
  SELECT cell_id, y0, CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 1),
         INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds
), dense AS (
  SELECT c.cell_id, c.month, CAST(year(c.month) AS INTEGER) AS year,
    CAST(month(c.month) AS INTEGER) AS period,
    CAST((year(c.month) - c.y0) * 12 + month(c.month) - 1 AS INTEGER) AS step,
    g.precip, g.temp, g.pet
  FROM cal c LEFT JOIN g USING (cell_id, month)
)
SELECT * FROM dense
