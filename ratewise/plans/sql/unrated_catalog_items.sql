-- For each new user with an accepted answer, the catalog items without an accepted answer.
WITH acc AS (
  SELECT DISTINCT user_id, item_id FROM rating_answers
  WHERE regexp_full_match(regexp_replace(answer, '^[ \t\n]+|[ \t\n]+$', '', 'g'), '[1-5]')
)
SELECT u.user_id, c.item_id
FROM (SELECT DISTINCT user_id FROM acc) u CROSS JOIN (SELECT DISTINCT item_id FROM catalog) c
WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.user_id = u.user_id AND acc.item_id = c.item_id)
