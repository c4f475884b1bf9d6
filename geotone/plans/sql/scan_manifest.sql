SELECT url, string_split(url, '/')[-1] AS file_name
FROM (SELECT list_last(regexp_split_to_array(trim(line, E' \t'), '[ \t]+')) AS url
      FROM manifest_lines
      WHERE contains(line, '.translation.export.CSV.zip'))
