-- One current record per application: latest parsed update time (none ranks lowest), then larger line id.
WITH r AS (
  SELECT line_id, trim(string_split(line, '&')[1], ' ') AS loanappid, string_split(line, '&')[2] AS basic,
         string_split(line, '&')[3] AS ut
  FROM loan_lines
), p AS (
  SELECT *, CASE
      WHEN regexp_full_match(ut, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ut, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(ut, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(ut, '%Y/%m/%d %H:%M')
      WHEN regexp_full_match(ut, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(ut, '%Y-%m-%dT%H:%M:%S')
    END AS t
  FROM r WHERE loanappid IS NOT NULL AND loanappid <> ''
)
SELECT loanappid, basic, t AS update_time, n_records FROM (
  SELECT *, count(*) OVER (PARTITION BY loanappid) AS n_records,
         row_number() OVER (PARTITION BY loanappid ORDER BY t DESC NULLS LAST, line_id DESC) AS rn
  FROM p
) WHERE rn = 1
