-- The 50 most-rated items (valid rows, repeats counted) with catalog titles.
WITH pop AS (
  SELECT item_id, count(*) AS n_ratings FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
  GROUP BY item_id ORDER BY n_ratings DESC, item_id LIMIT 50
)
SELECT CAST(row_number() OVER (ORDER BY p.n_ratings DESC, p.item_id) AS INTEGER) AS rank,
       p.item_id, c.title, p.n_ratings
FROM pop p LEFT JOIN catalog c USING (item_id)
