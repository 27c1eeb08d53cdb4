-- Season calendar expanded to one row per country, season, run month and lead.
WITH plan AS (
  SELECT DISTINCT country, CAST(season AS INTEGER) AS season, CAST(run_month AS INTEGER) AS run_month,
    CAST(regexp_extract(trim(l), '^([0-9]+)', 1) AS INTEGER) AS lead
  FROM (SELECT country, season, run_month, unnest(leads) AS l FROM season_calendar)
  WHERE regexp_extract(trim(l), '^([0-9]+)', 1) <> ''
)
SELECT country, season, run_month, lead,
  CASE WHEN lead IN (0, 1) THEN 30 WHEN lead = 2 THEN 60 WHEN lead = 3 THEN 90 WHEN lead = 4 THEN 120 END AS horizon_days,
  lead >= 4 AS zero_outlook
FROM plan
