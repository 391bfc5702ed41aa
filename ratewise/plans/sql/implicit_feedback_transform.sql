-- Implicit confidences (rating - 2.5) and binary targets of valid ratings.
SELECT user_id, item_id, rating - 2.5 AS confidence,
       CASE WHEN rating - 2.5 > 0 THEN 1.0 ELSE 0.0 END AS target
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
