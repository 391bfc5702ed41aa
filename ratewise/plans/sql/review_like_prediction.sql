-- Liking predicted from words by multinomial naive Bayes, learned from reviews whose author rated the item.
WITH cur AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY ts DESC, received_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  ) WHERE rn = 1
), d AS (
  SELECT review_id, list_filter(regexp_split_to_array(coalesce(body, ''), '\s+'), lambda x: x <> '') AS terms,
         CASE WHEN rating IS NULL THEN NULL WHEN rating > 2.5 THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT ON (review_id) * FROM reviews) LEFT JOIN cur USING (user_id, item_id)
), n AS (SELECT label, count(*) AS n FROM d WHERE label IS NOT NULL GROUP BY label),
words AS (SELECT label, unnest(terms) AS term FROM d WHERE label IS NOT NULL),
vocabulary AS (SELECT DISTINCT term FROM words),
s AS (SELECT label, count(*) AS s FROM words GROUP BY label),
st AS (SELECT label, term, count(*) AS st FROM words GROUP BY label, term),
likelihood AS (
  SELECT n.label, term, ln((coalesce(st, 0) + 1.0) / (coalesce(s, 0) + (SELECT count(*) FROM vocabulary))) AS ll
  FROM n CROSS JOIN vocabulary LEFT JOIN s USING (label) LEFT JOIN st USING (label, term)
), open AS (SELECT review_id, unnest(terms) AS term FROM d WHERE label IS NULL),
evidence AS (SELECT review_id, label, sum(ll) AS ll FROM open JOIN likelihood USING (term) GROUP BY 1, 2),
scores AS (
  SELECT review_id, n.label, ln((n.n + 1.0) / ((SELECT sum(n) FROM n) + (SELECT count(*) FROM n))) + coalesce(ll, 0) AS score
  FROM (SELECT review_id FROM d WHERE label IS NULL) CROSS JOIN n LEFT JOIN evidence USING (review_id, label)
), top AS (SELECT review_id, max(score) AS best FROM scores GROUP BY review_id)
SELECT review_id, CAST(min(label) FILTER (WHERE score = best) AS INTEGER) AS prediction,
       coalesce(sum(exp(score - best)) FILTER (WHERE label = 1), 0) / sum(exp(score - best)) AS probability
FROM scores JOIN top USING (review_id) GROUP BY review_id
