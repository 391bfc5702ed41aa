-- Term counts per review weighted by ln((N + 1) / (df + 1)).
WITH d AS (SELECT DISTINCT ON (review_id) review_id, body FROM reviews),
n AS (SELECT count(*) AS n FROM d),
tf AS (
  SELECT review_id, term, count(*) AS tf FROM (
    SELECT review_id, unnest(list_filter(regexp_split_to_array(coalesce(body, ''), '\s+'), lambda x: x <> '')) AS term FROM d
  ) GROUP BY 1, 2
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT review_id, term, tf, ln((n.n + 1.0) / (df.df + 1.0)) AS idf, tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tf_idf
FROM tf JOIN df USING (term) CROSS JOIN n
