-- Valid ratings as 0-based entries with rows and columns swapped (item, user).
SELECT item_id - 1 AS i, user_id - 1 AS j, rating AS value FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
