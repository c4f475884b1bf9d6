WITH d AS (
  SELECT *, CAST(added_at AS DATE) AS day FROM event_log
  QUALIFY row_number() OVER (PARTITION BY CAST(added_at AS DATE), country_code, source_url ORDER BY event_id) = 1),
f AS (SELECT *, CASE WHEN coalesce((contains(lower(source_url), 'apnews.com') OR contains(lower(source_url), 'reuters.com') OR contains(lower(source_url), 'bbc.com') OR contains(lower(source_url), 'npr.org') OR contains(lower(source_url), 'nytimes.com') OR contains(lower(source_url), 'washingtonpost.com') OR contains(lower(source_url), 'theguardian.com') OR contains(lower(source_url), 'aljazeera.com') OR contains(lower(source_url), 'dw.com')), false) THEN 1 ELSE 0 END AS is_reputable FROM d),
k AS (SELECT *, row_number() OVER (PARTITION BY day, country_code
                 ORDER BY is_reputable DESC, num_sources DESC NULLS LAST, event_id) AS rk FROM f)
SELECT day, country_code, CAST(rk AS INTEGER) AS rank, event_id, source_url, num_sources, is_reputable
FROM k WHERE rk <= 5
