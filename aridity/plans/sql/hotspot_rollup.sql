-- Sector scores as numbers (blank or text as 0.1), maximum per zone at levels 2, 1 and 0.
WITH long AS (
  SELECT place_code, 'general' AS sector, general AS v FROM hotspot_scores
  UNION ALL SELECT place_code, 'water', water FROM hotspot_scores
  UNION ALL SELECT place_code, 'nutrition', nutrition FROM hotspot_scores
  UNION ALL SELECT place_code, 'health', health FROM hotspot_scores
), scored AS (
  SELECT place_code, sector, coalesce(TRY_CAST(trim(v) AS DOUBLE), 0.1) AS score FROM long
), j AS (
  SELECT s.*, z2.parent_code AS adm1, z2.country, z1.parent_code AS adm0
  FROM scored s JOIN zones z2 ON z2.place_code = s.place_code AND z2.admin_level = 2
  LEFT JOIN zones z1 ON z1.place_code = z2.parent_code AND z1.admin_level = 1
)
SELECT * FROM (
  SELECT 2 AS admin_level, place_code, sector, max(score) AS score FROM j GROUP BY place_code, sector
  UNION ALL
  SELECT 1, adm1, sector, max(score) FROM j GROUP BY country, adm1, sector
  UNION ALL
  SELECT 0, max(adm0), sector, max(score) FROM j GROUP BY country, sector
) WHERE place_code IS NOT NULL
