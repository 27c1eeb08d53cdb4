-- Thornthwaite monthly PET from dense grid temperature and the cell latitude.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cell_id, month ORDER BY version DESC, loaded_at DESC,
      temp DESC NULLS LAST, lat DESC) AS rn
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
), t AS (SELECT d.*, g.lat, CASE WHEN d.temp < 0 THEN 0.0 ELSE d.temp END AS tc
      FROM dense d LEFT JOIN g USING (cell_id, month)),
pm AS (SELECT cell_id, period, avg(tc) AS mt FROM t GROUP BY ALL),
hi AS (SELECT cell_id, sum(pow(mt / 5, 1.514)) AS i FROM pm GROUP BY ALL),
ex AS (SELECT cell_id, i, 6.75e-7 * i * i * i - 7.71e-5 * i * i + 1.792e-2 * i + 0.49239 AS a FROM hi),
days AS (
  SELECT DISTINCT t.lat, leap, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM t, (VALUES (FALSE, 2001), (TRUE, 2000)) v(leap, y) WHERE t.lat IS NOT NULL
), dl AS (
  SELECT lat, leap, month(d) AS m, avg(24 / pi() * acos(greatest(-1.0, least(1.0,
      -tan(radians(lat)) * tan(0.409 * sin(2 * pi() * dayofyear(d) / 365 - 1.39)))))) AS hours
  FROM days GROUP BY ALL
)
SELECT t.cell_id, t.month,
  CASE WHEN t.tc IS NULL OR ex.i IS NULL OR ex.i = 0 THEN NULL WHEN t.tc = 0 THEN 0.0
       ELSE 16 * (dl.hours / 12) * (dayofmonth(last_day(t.month)) / 30.0) * pow(10 * t.tc / ex.i, ex.a) END AS pet_mm
FROM t LEFT JOIN ex USING (cell_id)
LEFT JOIN dl ON dl.lat = t.lat AND dl.m = t.period
  AND dl.leap = (t.year % 4 = 0 AND (t.year % 100 <> 0 OR t.year % 400 = 0))
