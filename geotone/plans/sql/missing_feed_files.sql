WITH m AS (
  SELECT url, string_split(url, '/')[-1] AS file_name
  FROM (SELECT list_last(regexp_split_to_array(trim(line, E' \t'), '[ \t]+')) AS url
        FROM manifest_lines WHERE contains(line, '.translation.export.CSV.zip')))
SELECT file_name, min(url) AS url FROM m
WHERE file_name NOT IN (SELECT file_name FROM event_lines)
  AND file_name NOT IN (SELECT file_name FROM feed_archives)
GROUP BY file_name
