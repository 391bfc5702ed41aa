-- Occurrences of each white-space separated word over all review rows.
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(coalesce(body, ''), '\s+'), lambda x: x <> '')) AS word FROM reviews
) GROUP BY word
