-- Tree and naive Bayes lines 'label,f1 f2 f3 f4': trimmed, split at the first comma, features on runs of spaces.
WITH l AS (
  SELECT line_id, source, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM example_lines WHERE source IN ('train_tree', 'test_tree', 'naive_bayes')
), q AS (
  SELECT *, strpos(t, ',') AS c,
         CASE WHEN strpos(t, ',') > 0 THEN substr(t, 1, strpos(t, ',') - 1) END AS lab,
         CASE WHEN strpos(t, ',') > 0
              THEN list_filter(regexp_split_to_array(substr(t, strpos(t, ',') + 1), ' +'), lambda x: x <> '') END AS parts
  FROM l
), s AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN c > 0 AND regexp_full_match(lab, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND len(parts) = 4
                      AND list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'ok'
                 ELSE 'bad' END AS status
  FROM q
), parsed AS (
  SELECT line_id, source, status, CASE WHEN status = 'ok' THEN CAST(lab AS DOUBLE) END AS label,
         CASE WHEN status = 'ok' THEN list_transform(parts, lambda x: CAST(x AS DOUBLE)) END AS features
  FROM s
)
SELECT * FROM parsed
