-- Valid spend lines numbered from 0 in line order.
WITH l AS (
  SELECT line_id, line, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM wholesale_lines
), f AS (
  SELECT *, list_transform(string_split(regexp_replace(t, ',$', ''), ','),
                           lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS fields
  FROM l
), pts AS (
  SELECT line_id, list_transform(fields, lambda x: CAST(x AS DOUBLE)) AS features FROM f
  WHERE NOT contains(line, 'Channel') AND t <> '' AND len(fields) = 8
    AND list_bool_and(list_transform(fields,
        lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))
)
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index FROM pts
