-- Multinomial naive Bayes with smoothing 1 over all valid count lines: priors and per-feature likelihoods.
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
), per AS (
  SELECT label, count(*) AS n_c, sum(features[1]) AS s0, sum(features[2]) AS s1, sum(features[3]) AS s2,
         sum(features[4]) AS s3
  FROM parsed WHERE status = 'ok' AND source = 'naive_bayes' GROUP BY label
), tot AS (SELECT sum(n_c) AS n, count(*) AS c FROM per),
cells AS (
  SELECT label, 0 AS feature, n_c, s0 AS s, s0 + s1 + s2 + s3 AS sc FROM per
  UNION ALL SELECT label, 1, n_c, s1, s0 + s1 + s2 + s3 FROM per
  UNION ALL SELECT label, 2, n_c, s2, s0 + s1 + s2 + s3 FROM per
  UNION ALL SELECT label, 3, n_c, s3, s0 + s1 + s2 + s3 FROM per
)
SELECT label, CAST(feature AS INTEGER) AS feature, (n_c + 1.0) / (tot.n + tot.c) AS prior,
       (s + 1.0) / (sc + 4.0) AS likelihood
FROM cells CROSS JOIN tot
