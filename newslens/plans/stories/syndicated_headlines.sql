WITH
-- include articles,
-- include headlines
SELECT
    headline,
    count(*) AS articles,
    count(DISTINCT source) AS sources,
    count(DISTINCT known_country) AS countries,
    first(source ORDER BY event_time, source) AS first_source,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM headlines
WHERE named_source IS NOT NULL
GROUP BY headline
HAVING sources >= 2
