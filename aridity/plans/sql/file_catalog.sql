-- Forecast deliveries by season, issue month and region, with size and latest-copy flags.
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
)
SELECT * FROM cat
