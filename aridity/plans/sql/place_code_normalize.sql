-- Stored place codes rebuilt as letter prefix plus digits padded to at least 6.
WITH codes AS (
  SELECT DISTINCT place_code FROM (
    SELECT place_code FROM zone_population UNION ALL SELECT place_code FROM hotspot_scores
    UNION ALL SELECT place_code FROM crop_yields) WHERE place_code IS NOT NULL
), c AS (
  SELECT place_code, upper(regexp_replace(place_code, '\s+', '', 'g')) AS s FROM codes
), p AS (
  SELECT place_code, regexp_extract(s, '^([A-Z]+)', 1) AS pre, regexp_extract(s, '^[A-Z]+([0-9]+)', 1) AS dig FROM c
)
SELECT place_code,
  CASE WHEN pre = '' OR dig = '' THEN NULL
       ELSE pre || CASE WHEN length(dig) >= 6 THEN dig ELSE lpad(dig, 6, '0') END END AS code
FROM p
