-- Mean and interpolated 0.33 quantile of monthly rain per cell and calendar month.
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
)
SELECT cell_id, CAST(month(month) AS INTEGER) AS period, count(precip) AS n, avg(precip) AS mean,
  quantile_cont(precip, 0.33) AS q33
FROM g WHERE precip IS NOT NULL GROUP BY ALL
