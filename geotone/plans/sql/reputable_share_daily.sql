WITH f AS (SELECT country_code, CAST(added_at AS DATE) AS day,
                  CASE WHEN coalesce((contains(lower(source_url), 'apnews.com') OR contains(lower(source_url), 'reuters.com') OR contains(lower(source_url), 'bbc.com') OR contains(lower(source_url), 'npr.org') OR contains(lower(source_url), 'nytimes.com') OR contains(lower(source_url), 'washingtonpost.com') OR contains(lower(source_url), 'theguardian.com') OR contains(lower(source_url), 'aljazeera.com') OR contains(lower(source_url), 'dw.com')), false) THEN 1 ELSE 0 END AS rep
           FROM event_log)
SELECT country_code, day, count(*) AS events, CAST(sum(rep) AS BIGINT) AS reputable_events,
       sum(rep) / count(*) AS share
FROM f GROUP BY country_code, day
