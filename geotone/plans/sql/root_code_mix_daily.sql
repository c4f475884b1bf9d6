SELECT CAST(added_at AS DATE) AS day, country_code, root_code, count(*) AS events,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY CAST(added_at AS DATE), country_code) AS share
FROM event_log GROUP BY CAST(added_at AS DATE), country_code, root_code
