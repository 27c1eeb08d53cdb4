-- Gamma shape and scale of 3-month sums per cell and calendar month (calibration 1998-2016).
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
), sums AS (
  SELECT cell_id, month, year, period,
    CASE WHEN count(p) OVER w = 3 THEN sum(p) OVER w END AS x
  FROM (SELECT *, CASE WHEN precip < 0 THEN 0 ELSE precip END AS p FROM dense)
  WINDOW w AS (PARTITION BY cell_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), cal_rows AS (
  SELECT *, CASE WHEN 1998 < min(year) OVER (PARTITION BY cell_id)
                   OR 2016 > max(year) OVER (PARTITION BY cell_id) + 1 THEN TRUE
                 ELSE year BETWEEN 1998 AND 2016 END AS in_cal
  FROM sums
), a AS (
  SELECT cell_id, period,
    avg(CASE WHEN in_cal AND x > 0 THEN x END) AS m,
    avg(CASE WHEN in_cal AND x > 0 THEN ln(x) END) AS ml,
    count(CASE WHEN in_cal AND x > 0 THEN 1 END) AS n,
    count(CASE WHEN x = 0 THEN 1 END) AS z, count(*) AS yrs
  FROM cal_rows GROUP BY ALL
), f AS (
  SELECT *, ln(m) - ml AS aa FROM a
), al AS (
  SELECT *, CASE WHEN n >= 1 AND aa > 0 THEN (1 + sqrt(1 + 4 * aa / 3)) / (4 * aa) END AS alpha FROM f
)
SELECT cell_id, period, alpha, m / alpha AS beta, z / yrs AS prob_zero FROM al
