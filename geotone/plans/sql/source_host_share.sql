WITH h AS (
  SELECT country_code,
         CASE WHEN contains(source_url, '://') THEN lower(regexp_extract(source_url, '://([^/?#:]*)', 1)) END AS host
  FROM event_log)
SELECT country_code, host, count(*) AS events,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM h GROUP BY country_code, host
