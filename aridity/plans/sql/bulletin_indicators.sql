-- Highest bulletin code per document, indicator and level-2 zone matched on its trimmed name.
WITH c AS (
  SELECT doc_id, table_no, row_no, col_no, min(header) AS header, min(text) AS text
  FROM bulletin_cells GROUP BY doc_id, table_no, row_no, col_no
), heads AS (
  SELECT doc_id, table_no, list(trim(header)) AS hs, arg_min(trim(header), col_no) AS first_header
  FROM c WHERE row_no = 0 GROUP BY ALL
), kinds AS (
  SELECT doc_id, table_no,
    CASE WHEN list_contains(hs, 'Category') AND list_contains(hs, 'County') THEN 'vegetation'
         WHEN list_contains(hs, 'Poor') AND list_contains(hs, 'Fair') AND list_contains(hs, 'Good') THEN 'livestock'
         WHEN first_header = 'Drought status' THEN 'drought_status' END AS indicator
  FROM heads
), body AS (
  SELECT c.doc_id, c.table_no, c.row_no, k.indicator,
    max(CASE WHEN c.col_no = 0 THEN c.text END) AS c0,
    max(CASE WHEN c.col_no = 2 THEN c.text END) AS c2,
    max(CASE WHEN c.col_no = 4 THEN c.text END) AS c4,
    max(CASE WHEN trim(c.header) = 'Poor' THEN c.text END) AS poor,
    max(CASE WHEN trim(c.header) = 'Fair' THEN c.text END) AS fair,
    max(CASE WHEN trim(c.header) = 'Good' THEN c.text END) AS good
  FROM c JOIN kinds k USING (doc_id, table_no)
  WHERE k.indicator IS NOT NULL AND c.row_no > 0
  GROUP BY c.doc_id, c.table_no, c.row_no, k.indicator
), filled AS (
  SELECT *, last_value(nullif(trim(c0), '') IGNORE NULLS) OVER (
      PARTITION BY doc_id, table_no ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS label
  FROM body
), names AS (
  SELECT doc_id, indicator,
    CASE label WHEN 'Extreme' THEN 1 WHEN 'Severe' THEN 2 WHEN 'Severe vegetation' THEN 2
      WHEN 'Moderate' THEN 3 WHEN 'Moderate vegetation' THEN 3 WHEN 'Normal' THEN 4 WHEN 'normal' THEN 4
      WHEN 'Normal vegetation' THEN 4 WHEN 'Above normal' THEN 5 WHEN 'Above' THEN 5 END AS code,
    unnest(regexp_split_to_array(c2, '[,()]')) AS county
  FROM filled WHERE indicator = 'vegetation'
  UNION ALL
  SELECT doc_id, indicator,
    CASE label WHEN 'Normal' THEN 1 WHEN 'Alert' THEN 2 WHEN 'Alarm' THEN 3 WHEN 'Emergency' THEN 4
      WHEN 'Recovery' THEN 5 END, c4
  FROM filled WHERE indicator = 'drought_status'
  UNION ALL
  SELECT doc_id, indicator, 1, unnest(string_split(poor, ',')) FROM filled WHERE indicator = 'livestock'
  UNION ALL
  SELECT doc_id, indicator, 2, unnest(string_split(fair, ',')) FROM filled WHERE indicator = 'livestock'
  UNION ALL
  SELECT doc_id, indicator, 3, unnest(string_split(good, ',')) FROM filled WHERE indicator = 'livestock'
), statuses AS (
  SELECT DISTINCT doc_id, indicator, trim(county) AS county, CAST(code AS INTEGER) AS code FROM names
  WHERE code IS NOT NULL AND county IS NOT NULL AND length(trim(county)) >= 4
)
SELECT s.doc_id, s.indicator, z.place_code, max(s.code) AS code
FROM statuses s JOIN zones z ON z.admin_level = 2 AND trim(z.name) = s.county
GROUP BY s.doc_id, s.indicator, z.place_code
