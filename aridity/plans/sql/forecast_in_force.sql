-- For each gauge day and lead the newest forecast that applies and was issued before the day.
WITH ingest AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_time ORDER BY received_at DESC,
      precip DESC NULLS LAST, precip_unit DESC NULLS LAST, tmin DESC NULLS LAST, tmax DESC NULLS LAST,
      tmean DESC NULLS LAST, temp_unit DESC NULLS LAST, qc_flag DESC NULLS LAST) AS rn
    FROM gauge_obs) WHERE rn = 1
), ok AS (
  SELECT *, lower(trim(precip_unit)) AS pu, lower(trim(temp_unit)) AS tu FROM cur
  WHERE station_id IN (SELECT station_id FROM stations)
    AND lower(trim(precip_unit)) IN ('mm', 'in', 'inch')
    AND lower(trim(temp_unit)) IN ('c', 'degc', 'f', 'k')
), mm AS (
  SELECT *, CASE WHEN precip = -999 THEN NULL
                 WHEN pu IN ('in', 'inch') THEN precip * 25.4 ELSE precip END AS p FROM ok
)
SELECT station_id, obs_time, received_at,
  CASE WHEN p < 0 THEN NULL ELSE p END AS precip_mm,
  CASE WHEN tmin = -999 THEN NULL WHEN tu = 'f' THEN (tmin - 32) * 5 / 9
       WHEN tu = 'k' THEN tmin - 273.15 ELSE tmin END AS tmin_c,
  CASE WHEN tmax = -999 THEN NULL WHEN tu = 'f' THEN (tmax - 32) * 5 / 9
       WHEN tu = 'k' THEN tmax - 273.15 ELSE tmax END AS tmax_c,
  CASE WHEN tmean = -999 THEN NULL WHEN tu = 'f' THEN (tmean - 32) * 5 / 9
       WHEN tu = 'k' THEN tmean - 273.15 ELSE tmean END AS tmean_c,
  qc_flag
FROM mm
), daily AS (
  SELECT i.station_id, CAST(i.obs_time AS DATE) AS day, s.lat,
    sum(precip_mm) AS precip_mm, min(tmin_c) AS tmin_c, max(tmax_c) AS tmax_c,
    avg(tmean_c) AS tmean_c, count(*) AS n_readings
  FROM ingest i LEFT JOIN stations s USING (station_id)
  GROUP BY i.station_id, CAST(i.obs_time AS DATE), s.lat
)
, spec AS (
  SELECT (max(lon) - min(lon)) / (max(ix) - min(ix)) AS dx, (max(lat) - min(lat)) / (max(iy) - min(iy)) AS dy,
         min(lon) AS lon0, min(ix) AS ix0, min(lat) AS lat0, min(iy) AS iy0 FROM forecast_grid
), place AS (
  SELECT station_id, floor((lon - (lon0 - ix0 * dx)) / dx + 0.5) AS ix, floor((lat - (lat0 - iy0 * dy)) / dy + 0.5) AS iy
  FROM stations, spec
), fc AS (
  SELECT *, issue + to_months(CASE WHEN lead <= 1 THEN 1 ELSE 2 END) AS first_month,
    issue + to_months(CASE WHEN lead = 0 THEN 2 WHEN lead = 1 THEN 4 ELSE 5 END) AS after
  FROM forecast_grid
), held AS (
  SELECT d.station_id, d.day, f.lead, d.precip_mm, f.issue, f.below, f.normal, f.above,
    row_number() OVER (PARTITION BY d.station_id, d.day, f.lead ORDER BY f.issue DESC, f.issued_at DESC,
      f.below DESC NULLS LAST, f.normal DESC NULLS LAST, f.above DESC NULLS LAST) AS rn
  FROM daily d JOIN place p USING (station_id)
  JOIN fc f ON f.ix = p.ix AND f.iy = p.iy AND d.day >= f.first_month AND d.day < f.after
    AND f.issued_at < CAST(d.day AS TIMESTAMP) AT TIME ZONE 'UTC'
)
SELECT station_id, day, lead, precip_mm, issue,
  CASE WHEN below BETWEEN 0 AND 100 THEN below END AS below,
  CASE WHEN normal BETWEEN 0 AND 100 THEN normal END AS normal,
  CASE WHEN above BETWEEN 0 AND 100 THEN above END AS above
FROM held WHERE rn = 1
