WITH r AS (
  SELECT * FROM event_log
  WHERE added_at >= (SELECT max(added_at) FROM event_log) - INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY country_code, source_url ORDER BY event_id) = 1)
SELECT event_id, country_code, source_url, root_code, num_sources, num_articles,
       CASE WHEN coalesce((contains(lower(source_url), 'apnews.com') OR contains(lower(source_url), 'reuters.com') OR contains(lower(source_url), 'bbc.com') OR contains(lower(source_url), 'npr.org') OR contains(lower(source_url), 'nytimes.com') OR contains(lower(source_url), 'washingtonpost.com') OR contains(lower(source_url), 'theguardian.com') OR contains(lower(source_url), 'aljazeera.com') OR contains(lower(source_url), 'dw.com')), false) THEN 1 ELSE 0 END AS is_reputable
FROM r
