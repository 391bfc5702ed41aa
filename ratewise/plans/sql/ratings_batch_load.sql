-- Current ratings: the latest valid row per (user, item) by ts, received_at, rating.
SELECT user_id, item_id, rating, ts, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY ts DESC, received_at DESC, rating DESC) AS rn
  FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
) WHERE rn = 1
