-- Exact profile of the ratings table: valid means present, not NaN, in [0.5, 5].
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE NOT coalesce(rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5, false)) AS n_invalid,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS n_ratings,
       count(DISTINCT user_id) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS n_users,
       count(DISTINCT item_id) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS n_items,
       sum(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS sum_rating,
       avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5) AS mean_rating
FROM ratings
