-- Reading the rating text back gives every row with a non-null rating.
SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL
