-- Newest non-empty issue per region on or before each monthly as-of date, 2017-01 to 2025-01.
WITH parts AS (
  SELECT file_name, received_at, size_bytes,
    regexp_extract(file_name, '_([A-Z][a-z]{2})-([A-Z][a-z]{2})_([A-Z][a-z]{2})([0-9]{4})_r([0-9]+)', 1) AS m1,
    regexp_extract(file_name, '_([A-Z][a-z]{2})-([A-Z][a-z]{2})_([A-Z][a-z]{2})([0-9]{4})_r([0-9]+)', 2) AS m2,
    regexp_extract(file_name, '_([A-Z][a-z]{2})-([A-Z][a-z]{2})_([A-Z][a-z]{2})([0-9]{4})_r([0-9]+)', 3) AS im,
    regexp_extract(file_name, '_([A-Z][a-z]{2})-([A-Z][a-z]{2})_([A-Z][a-z]{2})([0-9]{4})_r([0-9]+)', 4) AS iy,
    regexp_extract(file_name, '_([A-Z][a-z]{2})-([A-Z][a-z]{2})_([A-Z][a-z]{2})([0-9]{4})_r([0-9]+)', 5) AS rg
  FROM forecast_files
), cat AS (
  SELECT file_name, received_at,
    CASE WHEN m1 <> '' THEN m1 || '-' || m2 END AS season,
    CASE WHEN m1 <> '' THEN CAST(try_strptime('01' || im || iy, '%d%b%Y') AS DATE) END AS issue,
    CASE WHEN m1 <> '' THEN TRY_CAST(rg AS INTEGER) END AS region,
    size_bytes, size_bytes < 100 AS empty,
    received_at = max(received_at) OVER (PARTITION BY file_name) AS latest
  FROM parts
), usable AS (
  SELECT region, issue, arg_max(file_name, received_at) AS file_name FROM cat
  WHERE NOT empty AND issue IS NOT NULL AND region IS NOT NULL GROUP BY ALL
), as_of_dates AS (
  SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of
)
SELECT region, as_of, issue, file_name, CAST(date_diff('day', issue, as_of) AS INTEGER) AS age_days FROM (
  SELECT u.*, a.as_of, row_number() OVER (PARTITION BY u.region, a.as_of ORDER BY u.issue DESC) AS rn
  FROM usable u JOIN as_of_dates a ON u.issue <= a.as_of) WHERE rn = 1
