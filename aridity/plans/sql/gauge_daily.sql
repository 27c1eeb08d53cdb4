-- Daily station series (UTC days) from the cleaned gauge readings.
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
SELECT * FROM daily
