-- LIBSVM lines with 1-based strictly ascending indices, densified to the widest index over valid lines.
WITH l AS (
  SELECT line_id, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM example_lines WHERE source = 'libsvm'
), p AS (SELECT *, list_filter(regexp_split_to_array(t, '\s+'), lambda x: x <> '') AS toks FROM l),
r AS (
  SELECT *, toks[2:] AS rest,
         list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS BIGINT)) AS idx,
         list_transform(toks[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM p
), s AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN len(toks) >= 1 AND regexp_full_match(toks[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND coalesce(list_bool_and(list_transform(rest, lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), true)
                      AND coalesce(list_bool_and(list_transform(idx, lambda i: i >= 1)), true)
                      AND coalesce(list_bool_and(list_transform(range(1, len(idx)), lambda k: idx[k] < idx[k + 1])), true)
                 THEN 'ok' ELSE 'bad' END AS status
  FROM r
), w AS (SELECT coalesce(max(list_max(idx)), 0) AS d FROM s WHERE status = 'ok')
SELECT line_id, status, CASE WHEN status = 'ok' THEN CAST(toks[1] AS DOUBLE) END AS label,
       CASE WHEN status = 'ok'
            THEN list_transform(range(1, w.d + 1), lambda j: coalesce(vals[list_position(idx, j)], 0.0)) END AS features
FROM s CROSS JOIN w
