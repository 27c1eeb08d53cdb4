-- First link matching https?:// per stored page, then one row per distinct link.
WITH a AS (
  SELECT page_id, regexp_extract_all(html, '(?i)\shref\s*=\s*(?:"[^"]*"|''[^'']*'')', 0) AS xs FROM pages
), l AS (SELECT page_id, unnest(xs) AS attr, unnest(range(len(xs))) AS pos FROM a),
v AS (
  SELECT page_id, pos, regexp_extract(attr, '=\s*.(.*).$', 1, 's') AS link FROM l
), f AS (
  SELECT page_id, arg_min(link, pos) AS link FROM v WHERE regexp_matches(link, 'https?://') GROUP BY page_id
)
SELECT link, min(page_id) AS first_page FROM f GROUP BY link
