-- New users' answers: trimmed '1'-'5' accepted, '0' skipped, anything else rejected.
WITH a AS (
  SELECT *, regexp_replace(answer, '^[ \t\n]+|[ \t\n]+$', '', 'g') AS t FROM rating_answers
)
SELECT answer_id, user_id, item_id,
       CASE WHEN regexp_full_match(t, '[1-5]') THEN 'accepted' WHEN t = '0' THEN 'skipped' ELSE 'rejected' END AS status,
       CASE WHEN regexp_full_match(t, '[1-5]') THEN CAST(t AS DOUBLE) END AS rating
FROM a
