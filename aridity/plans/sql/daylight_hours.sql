-- Mean day length per grid latitude, leap flag and calendar month.
WITH lats AS (SELECT DISTINCT lat FROM grid_monthly),
days AS (
  SELECT lat, leap, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM lats, (VALUES (FALSE, 2001), (TRUE, 2000)) t(leap, y)
)
SELECT lat, leap, CAST(month(d) AS INTEGER) AS month,
  avg(24 / pi() * acos(greatest(-1.0, least(1.0,
      -tan(radians(lat)) * tan(0.409 * sin(2 * pi() * dayofyear(d) / 365 - 1.39)))))) AS hours
FROM days GROUP BY ALL
