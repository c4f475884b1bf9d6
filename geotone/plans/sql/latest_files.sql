WITH m AS (
  SELECT url, string_split(url, '/')[-1] AS file_name
  FROM (SELECT list_last(regexp_split_to_array(trim(line, E' \t'), '[ \t]+')) AS url
        FROM manifest_lines WHERE contains(line, '.translation.export.CSV.zip'))),
top AS (SELECT * FROM m ORDER BY file_name DESC, url DESC LIMIT 1164)
SELECT CAST(row_number() OVER (ORDER BY file_name, url) AS INTEGER) AS position, url, file_name FROM top
