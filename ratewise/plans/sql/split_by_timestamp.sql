-- Valid ratings labeled by the last digit of ts.
SELECT user_id, item_id, rating, ts,
       CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
