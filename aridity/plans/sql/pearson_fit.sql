-- Pearson III parameters of 3-month sums from calibration L-moments per cell and calendar month.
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
), v AS (
  SELECT cell_id, period, CASE WHEN in_cal THEN x END AS x FROM cal_rows
), r AS (
  SELECT *, CASE WHEN x IS NOT NULL THEN row_number() OVER (PARTITION BY cell_id, period ORDER BY x NULLS LAST) - 1 END AS i FROM v
), s AS (
  SELECT cell_id, period, count(x) AS n, count(CASE WHEN x > 0 THEN 1 END) AS nz,
    count(CASE WHEN x = 0 THEN 1 END) AS z, avg(x) AS b0, sum(i * x) AS s1, sum(i * (i - 1) * x) AS s2
  FROM r GROUP BY ALL
), l AS (
  SELECT *, b0 AS l1, 2 * (s1 / (n * (n - 1))) - b0 AS l2,
    s1 / (n * (n - 1)) AS b1, s2 / (n * (n - 1) * (n - 2)) AS b2 FROM s
), t AS (
  SELECT *, CASE WHEN n >= 4 AND l2 <> 0 THEN (6 * b2 - 6 * b1 + b0) / l2 END AS t3 FROM l
), aa AS (
  SELECT *, CASE WHEN abs(t3) < 1.0 / 3 THEN
      (1 + 0.2906 * (3 * pi() * t3 * t3)) / ((3 * pi() * t3 * t3) + 0.1882 * pow(3 * pi() * t3 * t3, 2) + 0.0442 * pow(3 * pi() * t3 * t3, 3))
    ELSE (0.36067 * (1 - abs(t3)) - 0.59567 * pow(1 - abs(t3), 2) + 0.25361 * pow(1 - abs(t3), 3))
       / (1 - 2.78861 * (1 - abs(t3)) + 2.56096 * pow(1 - abs(t3), 2) - 0.77045 * pow(1 - abs(t3), 3)) END AS a
  FROM t
), ok AS (SELECT *, nz >= 4 AND t3 IS NOT NULL AS good FROM aa)
SELECT cell_id, period,
  CASE WHEN good THEN z / n END AS prob_zero,
  CASE WHEN good THEN l1 END AS loc,
  CASE WHEN NOT good THEN NULL WHEN abs(t3) <= 1e-6 THEN l2 * sqrt(pi())
       ELSE l2 * sqrt(pi() * a) * exp(lgamma(a) - lgamma(a + 0.5)) END AS scale,
  CASE WHEN NOT good THEN NULL WHEN abs(t3) <= 1e-6 THEN 0.0 ELSE sign(t3) * 2 / sqrt(a) END AS skew
FROM ok
