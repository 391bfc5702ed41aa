-- Spend CSV lines: header, blank, ok (8 numeric fields after trimming and dropping one trailing comma) or bad.
WITH l AS (
  SELECT line_id, line,
         regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM wholesale_lines
), f AS (
  SELECT *, list_transform(string_split(regexp_replace(t, ',$', ''), ','),
                           lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS fields
  FROM l
), s AS (
  SELECT line_id, fields,
         CASE WHEN contains(line, 'Channel') THEN 'header'
              WHEN t = '' THEN 'blank'
              WHEN len(fields) = 8 AND list_bool_and(list_transform(fields,
                   lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'ok'
              ELSE 'bad' END AS status
  FROM f
)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN list_transform(fields, lambda x: CAST(x AS DOUBLE)) END AS features
FROM s
