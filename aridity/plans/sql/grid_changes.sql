-- The state of each cell and month at the end of every load day, compared with the one before.
WITH days AS (SELECT DISTINCT cell_id, month, CAST(loaded_at AS DATE) AS load_day FROM grid_monthly),
states AS (
  SELECT * FROM (
    SELECT d.*, CASE WHEN g.precip = -999 OR isnan(g.precip) THEN NULL ELSE g.precip END AS new_precip,
      row_number() OVER (PARTITION BY d.cell_id, d.month, d.load_day
        ORDER BY g.version DESC, g.loaded_at DESC, g.precip DESC NULLS LAST) AS rn
    FROM days d JOIN grid_monthly g ON g.cell_id = d.cell_id AND g.month = d.month
      AND CAST(g.loaded_at AS DATE) <= d.load_day)
  WHERE rn = 1
), compared AS (
  SELECT *, lag(new_precip) OVER w AS old_precip, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY cell_id, month ORDER BY load_day)
)
SELECT load_day, cell_id, month, CASE WHEN n = 1 THEN 'added' ELSE 'changed' END AS kind, old_precip, new_precip
FROM compared WHERE n = 1 OR new_precip IS DISTINCT FROM old_precip
