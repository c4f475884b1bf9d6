WITH r AS (
  SELECT * FROM event_log
  WHERE added_at >= (SELECT max(added_at) FROM event_log) - INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY country_code, source_url ORDER BY event_id) = 1),
k AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY num_sources DESC NULLS LAST, event_id) AS rk
      FROM r WHERE coalesce((contains(lower(source_url), 'apnews.com') OR contains(lower(source_url), 'reuters.com') OR contains(lower(source_url), 'bbc.com') OR contains(lower(source_url), 'npr.org') OR contains(lower(source_url), 'nytimes.com') OR contains(lower(source_url), 'washingtonpost.com') OR contains(lower(source_url), 'theguardian.com') OR contains(lower(source_url), 'aljazeera.com') OR contains(lower(source_url), 'dw.com')), false))
SELECT country_code, CAST(rk AS INTEGER) AS rank, source_url AS sourceurl, num_articles AS numarticles,
       num_sources AS numsources, root_code AS eventrootcode
FROM k WHERE rk <= 5
