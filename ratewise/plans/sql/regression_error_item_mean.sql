-- Item-mean predictor on test digits 8-9, trained on digits 0-7, against the global train mean.
WITH v AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
), tr AS (SELECT * FROM v WHERE ts % 10 <= 7),
te AS (SELECT * FROM v WHERE ts % 10 >= 8),
m AS (SELECT item_id, avg(rating) AS pred FROM tr GROUP BY item_id),
g AS (SELECT avg(rating) AS base FROM tr),
s AS (
  SELECT count(*) AS n_scored, avg((te.rating - m.pred) ^ 2) AS mse,
         sqrt(avg((te.rating - g.base) ^ 2)) AS baseline_rmse
  FROM te JOIN m USING (item_id) CROSS JOIN g
)
SELECT n_scored, mse, sqrt(mse) AS rmse, baseline_rmse,
       CASE WHEN baseline_rmse <> 0 THEN (baseline_rmse - sqrt(mse)) / baseline_rmse * 100 END AS improvement_pct
FROM s
