-- Valid ratings per item and UTC day of ts, with their mean.
SELECT item_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
GROUP BY 1, 2
