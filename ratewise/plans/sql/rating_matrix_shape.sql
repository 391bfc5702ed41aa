-- Size of the user x item matrix of valid ratings.
SELECT coalesce(max(user_id), 0) AS n_rows, coalesce(max(item_id), 0) AS n_cols, count(DISTINCT (user_id, item_id)) AS n_cells
FROM ratings
WHERE NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
