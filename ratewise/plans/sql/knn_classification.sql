-- Majority label of the three nearest training people (distance ties by id; vote ties to the smaller label).
WITH l AS (
  SELECT line_id, source, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM example_lines WHERE source IN ('knn_train', 'knn_query')
), p AS (SELECT *, list_filter(regexp_split_to_array(t, '[ \t]+'), lambda x: x <> '') AS f FROM l),
s AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN source = 'knn_train' AND len(f) = 4 AND regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN 'ok'
                 WHEN source <> 'knn_train' AND len(f) = 3 AND regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok'
                 ELSE 'bad' END AS status
  FROM p
), people AS (
  SELECT line_id, source, status, CASE WHEN status = 'ok' THEN f[1] END AS id,
         CASE WHEN status = 'ok' THEN CAST(f[2] AS DOUBLE) END AS height,
         CASE WHEN status = 'ok' THEN CAST(f[3] AS DOUBLE) END AS weight,
         CASE WHEN status = 'ok' AND source = 'knn_train' THEN CAST(f[4] AS INTEGER) END AS label
  FROM s
), tr AS (SELECT * FROM people WHERE status = 'ok' AND source = 'knn_train'),
qu AS (SELECT * FROM people WHERE status = 'ok' AND source = 'knn_query'),
dist AS (
  SELECT qu.id AS query_id, tr.id AS train_id, tr.label,
         sqrt((qu.height - tr.height) * (qu.height - tr.height) + (qu.weight - tr.weight) * (qu.weight - tr.weight)) AS distance
  FROM qu CROSS JOIN tr
), near AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS r FROM dist)
  WHERE r <= 3
), votes AS (SELECT query_id, label, count(*) AS v FROM near GROUP BY 1, 2)
SELECT query_id AS id, label FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY v DESC, label) AS r FROM votes
) WHERE r = 1
