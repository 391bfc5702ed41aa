-- Labeled-point features centered by each feature's mean and divided by its sample standard deviation (0 when constant).
WITH l AS (
  SELECT line_id, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM example_lines WHERE source = 'labeled_points'
), m AS (
  SELECT *,
    regexp_full_match(t, '\(([^,()\[\]]*),\[([^\[\]]*)\]\)') AS is_d,
    regexp_full_match(t, '\(([^,()\[\]]*),\(([^,()\[\]]*),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)') AS is_s,
    regexp_extract(t, '^\(([^,()\[\]]*),\[([^\[\]]*)\]\)$', ['lab', 'body']) AS d,
    regexp_extract(t, '^\(([^,()\[\]]*),\(([^,()\[\]]*),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)$', ['lab', 'n', 'idx', 'vals']) AS s
  FROM l
), items AS (
  SELECT *,
    regexp_replace(d.lab, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS dl,
    CASE WHEN d.body = '' THEN []::VARCHAR[] ELSE list_transform(string_split(d.body, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) END AS dv,
    regexp_replace(s.lab, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sl,
    regexp_replace(s.n, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sn,
    CASE WHEN s.idx = '' THEN []::VARCHAR[] ELSE list_transform(string_split(s.idx, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) END AS si,
    CASE WHEN s.vals = '' THEN []::VARCHAR[] ELSE list_transform(string_split(s.vals, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) END AS sv
  FROM m
), chk AS (
  SELECT *,
    coalesce(is_d AND regexp_full_match(dl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND len(dv) = 6
             AND coalesce(list_bool_and(list_transform(dv, lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true), false) AS dense_ok,
    coalesce(is_s AND regexp_full_match(sl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(sn, '[+-]?[0-9]+')
             AND TRY_CAST(sn AS INTEGER) = 6 AND len(si) = len(sv)
             AND coalesce(list_bool_and(list_transform(si, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))), true)
             AND coalesce(list_bool_and(list_transform(sv, lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true)
             AND len(list_distinct(list_transform(si, lambda x: TRY_CAST(x AS INTEGER)))) = len(si)
             AND coalesce(list_bool_and(list_transform(si, lambda x: TRY_CAST(x AS INTEGER) >= 0 AND TRY_CAST(x AS INTEGER) < 6)), true), false) AS sparse_ok
  FROM items
), pts AS (
  SELECT line_id,
         CASE WHEN dense_ok THEN CAST(dl AS DOUBLE) ELSE CAST(sl AS DOUBLE) END AS label,
         CASE WHEN dense_ok THEN list_transform(dv, lambda x: CAST(x AS DOUBLE))
              ELSE list_transform(range(0, 6), lambda j:
                   coalesce(list_transform(sv, lambda x: CAST(x AS DOUBLE))[list_position(list_transform(si, lambda x: CAST(x AS INTEGER)), j)], 0.0))
         END AS features
  FROM chk WHERE dense_ok OR sparse_ok
), cells AS (
  SELECT line_id, label, unnest(features) AS v, unnest(range(1, 7)) AS j FROM pts
), st AS (
  SELECT j, avg(v) AS m, stddev_samp(v) AS s, count(*) AS n FROM cells GROUP BY j
)
SELECT c.line_id, any_value(c.label) AS label,
       list(CASE WHEN st.n <= 1 OR st.s = 0 OR st.s IS NULL THEN 0.0 ELSE (c.v - st.m) / st.s END ORDER BY c.j) AS features
FROM cells c JOIN st USING (j)
GROUP BY c.line_id
