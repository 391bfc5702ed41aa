-- Per user, the count and mean of valid ratings.
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
GROUP BY user_id
