-- Valid ratings as 0-based matrix entries.
SELECT user_id - 1 AS i, item_id - 1 AS j, rating AS value FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
