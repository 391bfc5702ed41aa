-- Loan record lines split on '&' into three nullable strings.
SELECT line_id, string_split(line, '&')[1] AS loanappid, string_split(line, '&')[2] AS basic,
       string_split(line, '&')[3] AS update_time
FROM loan_lines
