-- Per reviewed catalog item, the 5 terms with the largest summed TF-IDF weight over its reviews.
WITH d AS (SELECT DISTINCT ON (review_id) review_id, item_id, body FROM reviews),
n AS (SELECT count(*) AS n FROM d),
tf AS (
  SELECT review_id, term, count(*) AS tf FROM (
    SELECT review_id, unnest(list_filter(regexp_split_to_array(coalesce(body, ''), '\s+'), lambda x: x <> '')) AS term FROM d
  ) GROUP BY 1, 2
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (
  SELECT d.item_id, tf.term, sum(tf.tf * ln((n.n + 1.0) / (df.df + 1.0))) AS weight
  FROM tf JOIN df USING (term) CROSS JOIN n JOIN d USING (review_id)
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY weight DESC, term) AS INTEGER) AS rank FROM w
)
SELECT r.item_id, c.title, r.rank, r.term, r.weight FROM r JOIN catalog c USING (item_id) WHERE r.rank <= 5
