-- Per user, the ascending list of rated items with duplicates.
SELECT user_id, list(item_id ORDER BY item_id) AS items, count(*) AS n
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
GROUP BY user_id
