SELECT detected_lang, count(*) AS count FROM articles_enriched GROUP BY ALL ORDER BY 2 DESC, 1
